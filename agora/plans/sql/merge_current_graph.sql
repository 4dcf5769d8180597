WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY batch_id DESC, snapshot_id DESC) AS rn
    FROM graph_snapshots
  ) WHERE rn = 1
), el AS (
  SELECT source, unnest(vertices) AS v FROM last
), flat AS (
  SELECT source, v.id AS id, v.type AS type, v.label AS label, v.degree AS degree FROM el
)
SELECT source, id, type, label, degree FROM (
  SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY type ASC NULLS FIRST, label ASC NULLS FIRST,
                                                               degree ASC NULLS FIRST) AS rn
  FROM flat
) WHERE rn = 1
