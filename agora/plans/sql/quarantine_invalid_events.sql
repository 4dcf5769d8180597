SELECT * FROM (
  SELECT *,
    CASE
      WHEN "timestamp" IS NULL THEN 'missing_time'
      WHEN user_id IS NULL OR product_id IS NULL OR seller_id IS NULL THEN 'missing_id'
      WHEN NOT (regexp_full_match(user_id, 'usr_[0-9]+') AND regexp_full_match(seller_id, 'sel_[0-9]+')
                AND regexp_full_match(product_id, 'prod_[0-9]+')) THEN 'bad_id'
      WHEN action_type IS NULL OR action_type NOT IN ('AIME', 'VOUT', 'ACHAT') THEN 'bad_action'
      WHEN price IS NULL OR NOT (price > 0) THEN 'bad_price'
    END AS reason
  FROM interactions
) WHERE reason IS NOT NULL
