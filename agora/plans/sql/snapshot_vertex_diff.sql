WITH p AS (
  SELECT source, snapshot_id,
         lag(snapshot_id) OVER (PARTITION BY source ORDER BY batch_id, snapshot_id) AS prev
  FROM graph_snapshots
), ids AS (
  SELECT DISTINCT snapshot_id, v.id AS id FROM (SELECT snapshot_id, unnest(vertices) AS v FROM graph_snapshots)
), cur AS (
  SELECT p.source, p.snapshot_id, ids.id FROM p JOIN ids ON ids.snapshot_id = p.snapshot_id
), prv AS (
  SELECT p.source, p.snapshot_id, ids.id FROM p JOIN ids ON ids.snapshot_id = p.prev
)
SELECT coalesce(c.source, v.source) AS source, coalesce(c.snapshot_id, v.snapshot_id) AS snapshot_id,
       CASE WHEN c.snapshot_id IS NOT NULL THEN c.id ELSE v.id END AS id,
       CASE WHEN c.snapshot_id IS NOT NULL AND v.snapshot_id IS NOT NULL THEN 'kept'
            WHEN c.snapshot_id IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM cur c FULL OUTER JOIN prv v
  ON c.source = v.source AND c.snapshot_id = v.snapshot_id AND c.id IS NOT DISTINCT FROM v.id
