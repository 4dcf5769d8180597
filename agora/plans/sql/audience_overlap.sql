WITH members AS (
    SELECT DISTINCT seller_id, user_id FROM interactions WHERE seller_id IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
    SELECT seller_id, count(*) AS audience FROM members GROUP BY seller_id
), shared AS (
    SELECT a.seller_id, b.seller_id AS rival_id, count(*) AS shared_users
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.seller_id <> b.seller_id
    GROUP BY a.seller_id, b.seller_id
), compared AS (
    SELECT s.*, shared_users / (a.audience + b.audience - shared_users)::DOUBLE AS overlap
    FROM shared s JOIN sizes a ON a.seller_id = s.seller_id JOIN sizes b ON b.seller_id = s.rival_id
)
SELECT seller_id, row_number() OVER (PARTITION BY seller_id ORDER BY overlap DESC, rival_id)::INT AS rank,
    rival_id, shared_users, overlap
FROM compared
QUALIFY rank <= 5
