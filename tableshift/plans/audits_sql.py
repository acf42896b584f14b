"""Reference SQL for the audits in ``audits``, for DuckDB."""

from tableshift.plans.shop_sql import (
    SHOP_COLLECTION_DOC_SQL,
    SHOP_COUPON_NUMBER_SQL,
    SHOP_COUPON_SQL,
    TARGETS_CTE,
)

ORPHAN_ORDER_GOODS_SQL = """
SELECT i.id, i.order_id,
       CASE WHEN i.order_id IS NULL THEN 'null_order'
            WHEN o.id IS NULL THEN 'order_missing'
            ELSE 'order_dropped' END AS reason
FROM legacy_order_items i LEFT JOIN legacy_orders o ON i.order_id = o.id
WHERE i.id > 0
  AND (i.order_id IS NULL OR o.id IS NULL OR NOT (o.id > 0 AND o.items_total_price IS NOT NULL))
"""

ORPHAN_COMMENTS_SQL = """
SELECT * FROM (
  SELECT c.id, c.order_item_id,
         CASE WHEN c.order_item_id IS NULL THEN 'no_line'
              WHEN i.id IS NULL THEN 'line_missing'
              WHEN i.order_id IS NULL THEN 'no_order'
              WHEN o.id IS NULL THEN 'order_missing'
              WHEN o.salt IS NULL OR o.created_at IS NULL THEN 'order_fields_null' END AS reason
  FROM legacy_comments c
  LEFT JOIN legacy_order_items i ON c.order_item_id = i.id
  LEFT JOIN legacy_orders o ON i.order_id = o.id
) WHERE reason IS NOT NULL
"""

UNISSUED_CAMPAIGNS_SQL = f"""
WITH s AS ({SHOP_COUPON_SQL}), n AS ({SHOP_COUPON_NUMBER_SQL})
SELECT s.id, s.old_string,
       (SELECT count(*) FROM legacy_coupons c WHERE c.coupon_string = s.old_string) AS n_coupons
FROM s WHERE s.id NOT IN (SELECT cid FROM n)
"""

CAMPAIGN_ISSUE_SUMMARY_SQL = f"""
WITH s AS ({SHOP_COUPON_SQL}), n AS ({SHOP_COUPON_NUMBER_SQL})
SELECT s.id AS cid, s.old_string,
       count(n.id) AS n_issued,
       count(n.id) FILTER (WHERE n.isUse = 1) AS n_used,
       count(DISTINCT n.userid) AS n_holders,
       count(n.id) FILTER (WHERE n.order_id <> 0) AS n_with_order
FROM s LEFT JOIN n ON n.cid = s.id
GROUP BY s.id, s.old_string
"""

DUPLICATE_PAYMENT_RECEIPTS_SQL = f"""
WITH r AS ({SHOP_COLLECTION_DOC_SQL})
SELECT order_id, count(*) AS n_receipts, count(DISTINCT ali_notify_id) AS n_notify_ids,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount, min(time) AS first_time, max(time) AS last_time
FROM r WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

PAYMENTS_WITHOUT_ORDER_SQL = f"""
WITH r AS ({SHOP_COLLECTION_DOC_SQL})
SELECT r.id, r.order_id, r.amount,
       CASE WHEN r.order_id IS NULL THEN 'null_order'
            WHEN o.id IS NULL THEN 'order_missing'
            ELSE 'order_dropped' END AS reason
FROM r LEFT JOIN legacy_orders o ON r.order_id = o.id
WHERE r.order_id IS NULL OR o.id IS NULL OR NOT (o.id > 0 AND o.items_total_price IS NOT NULL)
"""

REPEATED_NOTIFICATIONS_SQL = """
SELECT notify_id, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
       min(notify_time) AS first_time, max(notify_time) AS last_time,
       count(DISTINCT trade_status) AS n_statuses,
       count(*) FILTER (WHERE trade_status = 'TRADE_SUCCESS') AS n_success
FROM legacy_alipay_notifies WHERE notify_id IS NOT NULL
GROUP BY notify_id HAVING count(*) > 1
"""

_RECONCILE_SPECS = (
    ("shop_areas", "legacy_areas", False, "false"),
    ("shop_user", "legacy_users", True, "false"),
    ("shop_member", "legacy_users", True, "false"),
    ("shop_order", "legacy_orders", True, "items_total_price IS NULL"),
    ("shop_order_goods", "legacy_order_items", True, "false"),
    ("shop_coupon", "legacy_coupons", False, "coupon_string IS NULL"),
    ("shop_coupon_number", "legacy_coupons", False, "coupon_string IS NULL OR user_id IS NULL"),
    ("shop_collection_doc", "legacy_alipay_notifies", True,
     "coalesce(trade_status <> 'TRADE_SUCCESS', true)"),
    ("shop_comment", "legacy_comments", False, "false"),
)

RECONCILE_ROW_COUNTS_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{s}' AS source_table, n_source, n_skipped_key, n_filtered, "
    + ("n_source - n_skipped_key - n_filtered - n_target" if t == "shop_coupon" else "CAST(0 AS BIGINT)")
    + " AS n_merged, n_target FROM (SELECT count(*) AS n_source, "
    + ("count(*) FILTER (WHERE id <= 0)" if skip else "CAST(0 AS BIGINT)")
    + " AS n_skipped_key, count(*) FILTER (WHERE "
    + ("id > 0 AND " if skip else "")
    + f"({cond})) AS n_filtered FROM {s}), (SELECT count(*) AS n_target FROM {t})"
    for t, s, skip, cond in _RECONCILE_SPECS
)

RECONCILE_ORDER_PAYMENTS_SQL = """
WITH orders AS (
  SELECT id, state AS status, total_price AS order_amount FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
),
receipts AS (
  SELECT id, order_id, total_fee, coalesce('t' || trade_no, 'i' || id) AS payment
  FROM legacy_alipay_notifies WHERE id > 0 AND trade_status = 'TRADE_SUCCESS' AND order_id IS NOT NULL
),
firsts AS (
  SELECT order_id, coalesce(total_fee, 0) AS amount FROM receipts r
  WHERE id = (SELECT min(id) FROM receipts q WHERE q.order_id = r.order_id AND q.payment = r.payment)
),
paid AS (SELECT order_id, count(*) AS n, sum(amount) AS amount FROM firsts GROUP BY order_id),
judged AS (
  SELECT id, status, order_amount, coalesce(n, 0) AS n_payments, CAST(coalesce(amount, 0) AS DECIMAL(25,2)) AS paid_amount, CASE
    WHEN status IN (1, 2, 3, 8, 9, 10) AND n IS NULL THEN 'missing'
    WHEN status IN (1, 2, 3, 8, 9, 10) AND (order_amount IS NULL OR order_amount <> amount) THEN 'amount_differs'
    WHEN status IN (0, -10) AND n IS NOT NULL THEN 'unexpected'
  END AS finding
  FROM orders LEFT JOIN paid ON id = order_id
)
SELECT * FROM judged WHERE finding IS NOT NULL
"""
