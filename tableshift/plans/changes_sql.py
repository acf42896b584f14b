"""Reference SQL for the change-log jobs in ``changes``, for DuckDB."""

from tableshift.plans.shop_sql import _ORDER_COLUMNS

DEDUPE_ORDER_CHANGES_SQL = """
SELECT DISTINCT * FROM legacy_order_changes c
WHERE change_seq = (SELECT max(change_seq) FROM legacy_order_changes d WHERE d.id = c.id)
"""

UPSERT_ORDERS_FROM_CHANGES_SQL = f"""
WITH latest AS ({DEDUPE_ORDER_CHANGES_SQL}),
merged AS (
  SELECT * EXCLUDE (change_seq, op, changed_at) FROM latest WHERE op <> 'D'
  UNION ALL
  SELECT * FROM legacy_orders WHERE id NOT IN (SELECT id FROM latest)
)
SELECT {_ORDER_COLUMNS}
FROM merged WHERE id > 0 AND items_total_price IS NOT NULL
"""

_ORDER_IMAGE = """
id, salt, user_id, state, shipping_contact_name, shipping_zipcode, shipping_telephone, shipping_address,
shipping_mobile, items_total_price, shipping_fee, total_price, shipping_state, shipping_city, shipping_district,
cancel_time, request_refundment_time, affirm_refundment_time, complete_refundment_time, created_at, deal_time,
send_goods_at, complete_time, updated_at, invoice_type, buyer_order_message, seller_memo, invoice_title,
integral, order_type
"""

AUDIT_ORDER_CHANGES_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM legacy_order_changes),
images AS (
  SELECT change_seq, id, op, md5(CAST(row({_ORDER_IMAGE}) AS VARCHAR)) AS image FROM log
),
paired AS (
  SELECT *, lag(change_seq) OVER w AS previous_seq, lag(op) OVER w AS previous_op, lag(image) OVER w AS previous_image
  FROM images WINDOW w AS (PARTITION BY id ORDER BY change_seq)
),
snapshot AS (SELECT id, md5(CAST(row({_ORDER_IMAGE}) AS VARCHAR)) AS image FROM legacy_orders),
met AS (
  SELECT p.*, CASE WHEN previous_seq IS NULL THEN s.image WHEN previous_op <> 'D' THEN previous_image END AS met_image
  FROM paired p LEFT JOIN snapshot s ON p.id = s.id
),
judged AS (
  SELECT change_seq, id, op, previous_seq, CASE
    WHEN op = 'I' AND met_image IS NOT NULL THEN 'insert_existing'
    WHEN op = 'D' AND met_image IS NULL THEN 'delete_missing'
    WHEN op = 'D' AND met_image <> image THEN 'delete_differs'
    WHEN op NOT IN ('I', 'D') AND met_image IS NULL THEN 'update_missing'
  END AS problem
  FROM met
)
SELECT * FROM judged WHERE problem IS NOT NULL
"""
