WITH e AS (
  SELECT snapshot_id, unnest(edges) AS e FROM graph_snapshots
), ep AS (
  SELECT snapshot_id, id, sum(din) AS exp_in, sum(dout) AS exp_out FROM (
    SELECT snapshot_id, e.dst AS id, 1 AS din, 0 AS dout FROM e
    UNION ALL SELECT snapshot_id, e.src, 0, 1 FROM e
  ) WHERE id IS NOT NULL GROUP BY snapshot_id, id
), v AS (
  SELECT snapshot_id, unnest(vertices) AS v FROM graph_snapshots
), m AS (
  SELECT v.snapshot_id,
         count(*) FILTER (WHERE NOT coalesce(
             struct_extract(v.v, 'in') = coalesce(ep.exp_in, 0)
             AND struct_extract(v.v, 'out') = coalesce(ep.exp_out, 0)
             AND struct_extract(v.v, 'degree') = coalesce(ep.exp_in, 0) + coalesce(ep.exp_out, 0), false))
           AS degree_mismatches
  FROM v LEFT JOIN ep ON ep.snapshot_id = v.snapshot_id AND ep.id = struct_extract(v.v, 'id')
  GROUP BY v.snapshot_id
)
SELECT g.snapshot_id, g.source, g.batch_id, CAST(coalesce(m.degree_mismatches, 0) AS BIGINT) AS degree_mismatches,
       NOT coalesce(
         g.stats.total_active_interactions = len(list_filter(g.edges, lambda x: x.relationship IS DISTINCT FROM 'PROPOSE'))
         AND g.stats.active_users_count = len(list_filter(g.vertices, lambda x: x.type = 'User'))
         AND g.stats.active_sellers_count = len(list_filter(g.vertices, lambda x: x.type = 'Seller'))
         AND g.stats.active_products_count = len(list_filter(g.vertices, lambda x: x.type = 'Product')), false)
         AS stats_mismatch
FROM graph_snapshots g LEFT JOIN m USING (snapshot_id)
