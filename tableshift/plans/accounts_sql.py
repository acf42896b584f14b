"""Reference SQL for the jobs in ``accounts``, for DuckDB."""

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH grouped AS (
  SELECT id, min(id) OVER (PARTITION BY lower(rtrim(email, ' '))) AS kept_id
  FROM legacy_users WHERE id > 0 AND rtrim(email, ' ') <> ''
)
SELECT g.id AS user_id, g.kept_id,
  (SELECT count(*) FROM legacy_orders o WHERE o.user_id = g.id AND o.id > 0 AND o.items_total_price IS NOT NULL) AS n_orders,
  (SELECT count(*) FROM legacy_comments c WHERE c.user_id = g.id) AS n_comments,
  (SELECT count(*) FROM legacy_coupons k WHERE k.user_id = g.id AND k.coupon_string IS NOT NULL) AS n_coupons
FROM grouped g WHERE g.id <> g.kept_id
"""
