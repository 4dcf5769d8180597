WITH resolved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, batch_id ORDER BY snapshot_id DESC) AS rn
    FROM graph_snapshots
  ) WHERE rn = 1
), el AS (
  SELECT source, batch_id, unnest(vertices) AS v FROM resolved
), flat AS (
  SELECT source, batch_id, v.id AS id, v.type AS type, v.label AS label, v.degree AS degree FROM el
)
SELECT source, batch_id, id, type, degree FROM (
  SELECT *, row_number() OVER (PARTITION BY source, batch_id, id
                               ORDER BY type ASC NULLS FIRST, label ASC NULLS FIRST, degree ASC NULLS FIRST) AS rn
  FROM flat
) WHERE rn = 1
