WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY batch_id DESC, snapshot_id DESC) AS rn
    FROM graph_snapshots
  ) WHERE rn = 1
)
SELECT source, batch_id, snapshot_id, stats.timestamp AS published_at,
       stats.total_active_interactions AS total_active_interactions,
       stats.active_users_count AS active_users_count,
       stats.active_sellers_count AS active_sellers_count,
       stats.active_products_count AS active_products_count,
       CAST(len(vertices) AS BIGINT) AS vertex_count, CAST(len(edges) AS BIGINT) AS edge_count
FROM latest
UNION ALL
SELECT NULL, NULL, NULL, NULL, 0, 0, 0, 0, 0, 0
WHERE NOT EXISTS (SELECT 1 FROM graph_snapshots)
