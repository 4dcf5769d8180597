WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY batch_id DESC, snapshot_id DESC) AS rn
    FROM graph_snapshots
  ) WHERE rn = 1
), el AS (
  SELECT source, unnest(vertices) AS v FROM latest
), flat AS (
  SELECT source, v.id AS id, v.type AS type, v.label AS label, CAST(coalesce(v.degree, 0) AS BIGINT) AS degree FROM el
)
SELECT source, rank, id, type,
       CASE WHEN type = 'User' THEN 'Acheteur' WHEN type = 'Seller' THEN 'Vendeur' ELSE 'Produit' END AS kind,
       degree
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY degree DESC, id ASC NULLS LAST,
                                    type ASC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS rank
  FROM flat
) WHERE rank <= 5
