"""Reference SQL for the jobs in ``places``, for DuckDB."""

LINK_ORDERS_TO_AREAS_SQL = """
WITH areas AS (
  SELECT coalesce(parent_id, 0) AS parent_id, rtrim(name, ' ') AS name, min(id) AS id FROM legacy_areas
  WHERE rtrim(name, ' ') <> '' GROUP BY ALL
)
SELECT o.id, p.id AS province_id, c.id AS city_id, d.id AS district_id
FROM legacy_orders o
LEFT JOIN areas p ON p.parent_id = 0 AND p.name = rtrim(o.shipping_state, ' ')
LEFT JOIN areas c ON c.parent_id = p.id AND c.name = rtrim(o.shipping_city, ' ')
LEFT JOIN areas d ON d.parent_id = c.id AND d.name = rtrim(o.shipping_district, ' ')
WHERE o.id > 0 AND o.items_total_price IS NOT NULL
"""

FILL_MEMBER_AREAS_SQL = """
WITH RECURSIVE named AS (
  SELECT id, coalesce(parent_id, 0) AS parent_id, nullif(rtrim(name, ' '), '') AS name FROM legacy_areas
),
paths AS (
  SELECT id, name AS path FROM named WHERE parent_id = 0
  UNION ALL
  SELECT n.id, p.path || n.name FROM named n JOIN paths p ON n.parent_id = p.id
),
unique_paths AS (SELECT path, min(id) AS id FROM paths WHERE path IS NOT NULL GROUP BY path),
found AS (
  SELECT u.id AS user_id, p.id AS area_id, row_number() OVER (PARTITION BY u.id ORDER BY length(p.path) DESC) AS place
  FROM legacy_users u JOIN unique_paths p ON starts_with(u.address, p.path)
)
SELECT u.id AS user_id, f.area_id
FROM legacy_users u LEFT JOIN found f ON u.id = f.user_id AND f.place = 1 WHERE u.id > 0
"""
