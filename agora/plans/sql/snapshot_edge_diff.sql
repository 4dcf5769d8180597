WITH p AS (
  SELECT source, snapshot_id,
         lag(snapshot_id) OVER (PARTITION BY source ORDER BY batch_id, snapshot_id) AS prev
  FROM graph_snapshots
), keys AS (
  SELECT DISTINCT snapshot_id, e.src AS src, e.dst AS dst, e.relationship AS relationship
  FROM (SELECT snapshot_id, unnest(edges) AS e FROM graph_snapshots)
), cur AS (
  SELECT p.source, p.snapshot_id, k.src, k.dst, k.relationship FROM p JOIN keys k ON k.snapshot_id = p.snapshot_id
), prv AS (
  SELECT p.source, p.snapshot_id, k.src, k.dst, k.relationship FROM p JOIN keys k ON k.snapshot_id = p.prev
)
SELECT coalesce(c.source, v.source) AS source, coalesce(c.snapshot_id, v.snapshot_id) AS snapshot_id,
       CASE WHEN c.snapshot_id IS NOT NULL THEN c.src ELSE v.src END AS src,
       CASE WHEN c.snapshot_id IS NOT NULL THEN c.dst ELSE v.dst END AS dst,
       CASE WHEN c.snapshot_id IS NOT NULL THEN c.relationship ELSE v.relationship END AS relationship,
       CASE WHEN c.snapshot_id IS NOT NULL AND v.snapshot_id IS NOT NULL THEN 'kept'
            WHEN c.snapshot_id IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM cur c FULL OUTER JOIN prv v
  ON c.source = v.source AND c.snapshot_id = v.snapshot_id AND c.src IS NOT DISTINCT FROM v.src
     AND c.dst IS NOT DISTINCT FROM v.dst AND c.relationship IS NOT DISTINCT FROM v.relationship
