WITH vertices AS (
    SELECT snapshot_id, v.id AS id, v.type AS type, v.label AS label, v."in" AS n_in, v."out" AS n_out, v.degree AS degree
    FROM (SELECT snapshot_id, unnest(vertices) AS v FROM graph_snapshots)
), lost AS (
    SELECT snapshot_id, e.src AS src, e.dst AS dst
    FROM (SELECT snapshot_id, unnest(edges) AS e FROM graph_snapshots)
    WHERE trim(e.src, ' ') = 'usr_100' OR trim(e.dst, ' ') = 'usr_100'
), lost_in AS (
    SELECT snapshot_id, dst AS id, count(*) AS n FROM lost GROUP BY ALL
), lost_out AS (
    SELECT snapshot_id, src AS id, count(*) AS n FROM lost GROUP BY ALL
)
SELECT v.snapshot_id, v.id, v.type, v.label,
    v.n_in - coalesce(i.n, 0) AS in_degree,
    v.n_out - coalesce(o.n, 0) AS out_degree,
    v.degree - coalesce(i.n, 0) - coalesce(o.n, 0) AS degree
FROM vertices v
LEFT JOIN lost_in i ON i.snapshot_id = v.snapshot_id AND i.id = v.id
LEFT JOIN lost_out o ON o.snapshot_id = v.snapshot_id AND o.id = v.id
WHERE v.id IS NULL OR trim(v.id, ' ') <> 'usr_100'
