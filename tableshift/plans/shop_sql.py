"""Reference SQL for the table mappings in ``shop``, for DuckDB.

Each constant states, as plain SQL over the legacy tables (registered as views
under their own names), what the matching job returns. The test suite runs
them in DuckDB and compares with the Spark results. DuckDB spells
``TIMESTAMP_NTZ`` as ``TIMESTAMP``; ``arg_min_null`` keeps a NULL value of the
lowest row where ``arg_min`` would skip it.
"""

SHOP_AREAS_SQL = """
SELECT id AS area_id, coalesce(parent_id, 0) AS parent_id, lft, rgt, name AS area_name, active
FROM legacy_areas
"""

SHOP_USER_SQL = """
SELECT id, username, encrypted_password AS password, password_salt, email
FROM legacy_users WHERE id > 0
"""

_SHOP_MEMBER = """
SELECT id AS user_id, name AS true_name, telephone, mobile, address AS contact_addr, qq, msn,
       gender AS sex, birthday,
       CAST(CASE {key} WHEN 'staff' THEN 5 WHEN 'partner' THEN 6 ELSE 4 END AS INTEGER) AS group_id,
       integral AS point, zipcode AS zip,
       CAST(CASE WHEN blocked_at IS NOT NULL THEN 3 ELSE 1 END AS INTEGER) AS status,
       created_at + INTERVAL 8 HOUR AS time, last_sign_in_at + INTERVAL 8 HOUR AS last_login,
       CAST(NULL AS VARCHAR) AS history
FROM legacy_users WHERE id > 0
"""
SHOP_MEMBER_SQL = _SHOP_MEMBER.format(key="user_type")
SHOP_MEMBER_CI_SQL = _SHOP_MEMBER.format(key="lower(rtrim(user_type, ' '))")

_ORDER_COLUMNS = """
       id, salt AS order_no, user_id, CAST(5 AS INTEGER) AS pay_type, state AS status,
       shipping_contact_name AS accept_name, shipping_zipcode AS postcode,
       shipping_telephone AS telphone, shipping_address AS address, shipping_mobile AS mobile,
       items_total_price AS payable_amount, items_total_price AS real_amount,
       shipping_fee AS payable_freight, shipping_fee AS real_freight,
       shipping_state AS province, shipping_city AS city, shipping_district AS area,
       cancel_time + INTERVAL 8 HOUR AS cancel_time,
       request_refundment_time + INTERVAL 8 HOUR AS request_refundment_time,
       affirm_refundment_time + INTERVAL 8 HOUR AS affirm_refundment_time,
       complete_refundment_time + INTERVAL 8 HOUR AS complete_refundment_time,
       created_at + INTERVAL 8 HOUR AS create_time,
       deal_time + INTERVAL 8 HOUR AS pay_time,
       send_goods_at + INTERVAL 8 HOUR AS send_time,
       complete_time + INTERVAL 8 HOUR AS completion_time,
       updated_at + INTERVAL 8 HOUR AS updated_at,
       CAST(1 + coalesce(invoice_type, -1) AS INTEGER) AS invoice,
       buyer_order_message AS postscript, seller_memo AS note, invoice_title,
       total_price AS order_amount, integral AS point, order_type,
       CAST(NULL AS VARCHAR) AS distribution
"""

SHOP_ORDER_SQL = f"""
SELECT {_ORDER_COLUMNS}
FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
"""

SHOP_ORDER_GOODS_SQL = """
SELECT id, order_id, product_id AS goods_id, unit_price AS goods_price, unit_price AS real_price,
       quantity AS goods_nums, swap_colors AS color, swap_colors_content AS color_content,
       CAST(NULL AS VARCHAR) AS img
FROM legacy_order_items WHERE id > 0
"""

_CAMPAIGNS = """
SELECT {key} AS grp,
       arg_min_null(coupon_string, id) AS old_string,
       arg_min_null(obtain_reason, id) AS obtain_reason,
       arg_min_null(coupon_name, id) AS name,
       arg_min_null(limit_price, id) AS rule,
       arg_min_null(discount_fee, id) AS money,
       max(coupon_start) AS s, max(coupon_end) AS e, min(updated_at) AS u
FROM legacy_coupons WHERE coupon_string IS NOT NULL
GROUP BY {key}
"""

_SHOP_COUPON = """
SELECT CAST(row_number() OVER (ORDER BY s ASC NULLS FIRST, old_string ASC) AS BIGINT) AS id,
       old_string, obtain_reason, name, rule, money, CAST(1 AS INTEGER) AS isActivity,
       s + INTERVAL 8 HOUR AS startTime, e + INTERVAL 8 HOUR AS endTime,
       u + INTERVAL 8 HOUR AS updateTime, false AS reg_obtain
FROM ({campaigns}) g
"""
SHOP_COUPON_SQL = _SHOP_COUPON.format(campaigns=_CAMPAIGNS.format(key="coupon_string"))
SHOP_COUPON_CI_SQL = _SHOP_COUPON.format(
    campaigns=_CAMPAIGNS.format(key="lower(rtrim(coupon_string, ' '))")
)

_SHOP_COUPON_NUMBER = """
SELECT c.id, c.coupon_number AS number, s.id AS cid, c.user_id AS userid,
       c.discount_fee AS money, CAST(1 AS INTEGER) AS status,
       CAST(coalesce(c.is_used, 1) AS TINYINT) AS isUse,
       CAST(coalesce(c.order_id, 0) AS BIGINT) AS order_id,
       c.coupon_start + INTERVAL 8 HOUR AS startTime, c.coupon_end + INTERVAL 8 HOUR AS endTime,
       c.created_at + INTERVAL 8 HOUR AS createTime
FROM legacy_coupons c JOIN ({campaigns}) s ON {match}
WHERE c.coupon_string IS NOT NULL AND c.user_id IS NOT NULL
"""
SHOP_COUPON_NUMBER_SQL = _SHOP_COUPON_NUMBER.format(
    campaigns=SHOP_COUPON_SQL, match="c.coupon_string = s.old_string"
)
SHOP_COUPON_NUMBER_CI_SQL = _SHOP_COUPON_NUMBER.format(
    campaigns=SHOP_COUPON_CI_SQL,
    match="lower(rtrim(c.coupon_string, ' ')) = lower(rtrim(s.old_string, ' '))",
)

_SHOP_COLLECTION_DOC = """
SELECT id, order_id, total_fee AS amount, notify_time + INTERVAL 8 HOUR AS time,
       CAST(5 AS INTEGER) AS payment_id, CAST(1 AS INTEGER) AS pay_status, CAST(0 AS INTEGER) AS if_del,
       body AS ali_body, buyer_email AS ali_buyer_email, buyer_id AS ali_buyer_id,
       exterface AS ali_exterface, is_success AS ali_is_success, notify_id AS ali_notify_id,
       substring(CAST(notify_time AS VARCHAR), 1, 19) AS ali_notify_time,
       notify_type AS ali_notify_type, out_trade_no AS ali_out_trade_no,
       payment_type AS ali_payment_type, seller_email AS ali_seller_email,
       seller_id AS ali_seller_id, subject AS ali_subject,
       CAST(total_fee AS VARCHAR) AS ali_total_fee, trade_no AS ali_trade_no,
       trade_status AS ali_trade_status, sign AS ali_sign, sign_type AS ali_sign_type,
       CAST(NULL AS BIGINT) AS user_id
FROM legacy_alipay_notifies WHERE id > 0 AND {cond}
"""
SHOP_COLLECTION_DOC_SQL = _SHOP_COLLECTION_DOC.format(cond="trade_status = 'TRADE_SUCCESS'")
SHOP_COLLECTION_DOC_CI_SQL = _SHOP_COLLECTION_DOC.format(
    cond="lower(rtrim(trade_status, ' ')) = 'trade_success'"
)

SHOP_COMMENT_SQL = """
SELECT c.id, c.user_id, c.product_id AS goods_id, o.salt AS order_no, c.content AS contents,
       CAST(abs(CAST(c.disabled AS INTEGER) - 1) AS TINYINT) AS status, c.is_like,
       o.created_at + INTERVAL 8 HOUR AS time, c.created_at + INTERVAL 8 HOUR AS comment_time
FROM legacy_comments c
LEFT JOIN legacy_order_items i ON c.order_item_id = i.id
LEFT JOIN legacy_orders o ON i.order_id = o.id
"""

SHOP_REFUNDMENT_DOC_SQL = "SELECT CAST(NULL AS BIGINT) AS id WHERE false"

# All ten targets as common table expressions, for checks over the targets.
TARGETS_CTE = "WITH " + ",\n".join(
    f"{name} AS ({sql})"
    for name, sql in (
        ("shop_areas", SHOP_AREAS_SQL),
        ("shop_user", SHOP_USER_SQL),
        ("shop_member", SHOP_MEMBER_SQL),
        ("shop_order", SHOP_ORDER_SQL),
        ("shop_order_goods", SHOP_ORDER_GOODS_SQL),
        ("shop_coupon", SHOP_COUPON_SQL),
        ("shop_coupon_number", SHOP_COUPON_NUMBER_SQL),
        ("shop_refundment_doc", SHOP_REFUNDMENT_DOC_SQL),
        ("shop_collection_doc", SHOP_COLLECTION_DOC_SQL),
        ("shop_comment", SHOP_COMMENT_SQL),
    )
)
