"""Reference SQL for the area-tree jobs in ``areas``, for DuckDB.

The interval questions are plain theta joins here; the jobs answer them with
dyadic stabbing joins instead, and the tests check both agree.
"""

TREE_DEPTH_SQL = """
SELECT a.id AS area_id, CAST(count(b.id) AS BIGINT) AS depth
FROM legacy_areas a
LEFT JOIN legacy_areas b ON b.lft <= a.lft AND b.rgt >= a.rgt
GROUP BY a.id
"""

TREE_DESCENDANT_COUNT_SQL = """
SELECT id AS area_id,
       CAST(floor((coalesce(rgt, 0) - coalesce(lft, 0) - 1) / 2) AS BIGINT) AS descendants
FROM legacy_areas
"""

AREA_ANCESTORS_SQL = """
SELECT a.id AS area_id, b.id AS ancestor_id, a.id = b.id AS is_self
FROM legacy_areas a
JOIN legacy_areas b ON b.lft <= a.lft AND b.rgt >= a.rgt
"""

AUDIT_CHILDLESS_AREAS_SQL = """
SELECT a.id AS area_id, a.name AS area_name
FROM legacy_areas a
JOIN legacy_areas b ON b.lft <= a.lft AND b.rgt >= a.rgt
WHERE a.active = 1 AND floor((coalesce(a.rgt, 0) - coalesce(a.lft, 0) - 1) / 2) = 0
GROUP BY a.id, a.name
HAVING count(*) = 2
"""

CHILDLESS_AREAS_BY_PARENT_SQL = """
SELECT a.id AS area_id, a.name AS area_name
FROM legacy_areas a
JOIN legacy_areas p ON a.parent_id = p.id
WHERE a.active = 1 AND a.parent_id <> 0 AND (p.parent_id IS NULL OR p.parent_id = 0)
  AND NOT EXISTS (SELECT 1 FROM legacy_areas c WHERE c.parent_id = a.id)
"""

TREE_INTEGRITY_AUDIT_SQL = """
WITH a AS (SELECT id, parent_id, lft, rgt FROM legacy_areas),
valid AS (SELECT * FROM a WHERE lft IS NOT NULL AND rgt IS NOT NULL AND lft < rgt),
bounds AS (SELECT DISTINCT id, b FROM (SELECT id, lft AS b FROM a UNION ALL SELECT id, rgt FROM a) WHERE b IS NOT NULL),
shared AS (SELECT b FROM bounds GROUP BY b HAVING count(*) > 1),
expected AS (
  SELECT c.id, arg_max(o.id, struct_pack(l := o.lft, nr := -o.rgt, ni := -o.id)) AS exp_id
  FROM valid c JOIN valid o ON o.lft < c.lft AND o.rgt > c.rgt AND o.id <> c.id
  GROUP BY c.id)
SELECT id AS area_id, 'null_interval' AS problem FROM a WHERE lft IS NULL OR rgt IS NULL
UNION ALL SELECT id, 'inverted_interval' FROM a WHERE lft >= rgt
UNION ALL SELECT id, 'dangling_parent' FROM a
  WHERE parent_id IS NOT NULL AND parent_id <> 0 AND parent_id NOT IN (SELECT id FROM a)
UNION ALL SELECT DISTINCT bounds.id, 'shared_bound' FROM bounds JOIN shared USING (b)
UNION ALL SELECT v.id, 'parent_mismatch' FROM valid v LEFT JOIN expected e ON v.id = e.id
  WHERE CASE WHEN e.exp_id IS NULL THEN v.parent_id IS NOT NULL AND v.parent_id <> 0
             ELSE v.parent_id IS NULL OR v.parent_id <> e.exp_id END
"""

# Parent-pointer walks: from every area, step to the parent until a root
# (parent NULL or 0), a parent id matching no row, or a row already visited.
_WALK = """
WITH RECURSIVE walk(area_id, cur, depth, ids, names) AS (
  SELECT id, id, 1, [id], [coalesce(name, '')] FROM legacy_areas
  UNION ALL
  SELECT w.area_id, a.parent_id, w.depth + 1, list_append(w.ids, a.parent_id),
         list_append(w.names, coalesce(p.name, ''))
  FROM walk w
  JOIN legacy_areas a ON a.id = w.cur
  LEFT JOIN legacy_areas p ON p.id = a.parent_id
  WHERE a.parent_id IS NOT NULL AND a.parent_id <> 0 AND NOT list_contains(w.ids, a.parent_id)
),
last AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY depth DESC) = 1
),
chains AS (
  SELECT l.area_id,
         (e.id IS NOT NULL AND (e.parent_id IS NULL OR e.parent_id = 0)) AS whole,
         l.cur, l.depth, l.ids, l.names
  FROM last l LEFT JOIN legacy_areas e ON e.id = l.cur
)
"""

AREA_DEPTH_BY_PARENT_SQL = _WALK + """
SELECT area_id, CASE WHEN whole THEN CAST(depth AS INTEGER) END AS depth,
       CASE WHEN whole THEN cur END AS root_id
FROM chains
"""

AREA_PATHS_SQL = _WALK + """
SELECT area_id,
       CASE WHEN whole THEN array_to_string(list_reverse(names), ' / ') END AS path,
       CASE WHEN whole THEN list_reverse(ids) END AS id_path
FROM chains
"""

REBUILD_AREA_INTERVALS_SQL = _WALK + """,
forest AS (
  SELECT c.area_id, list_reverse(c.ids) AS path, CAST(c.depth AS INTEGER) AS depth, a.parent_id
  FROM chains c JOIN legacy_areas a ON a.id = c.area_id WHERE c.whole
),
ranked AS (SELECT *, row_number() OVER (ORDER BY path) AS pos FROM forest),
sizes AS (SELECT unnest(path) AS area_id, count(*) AS size FROM forest GROUP BY 1)
SELECT r.area_id,
       CAST(CASE WHEN r.depth = 1 THEN 0 ELSE r.parent_id END AS BIGINT) AS parent_id,
       CAST(2 * r.pos - r.depth AS INTEGER) AS lft,
       CAST(2 * r.pos - r.depth + 2 * s.size - 1 AS INTEGER) AS rgt,
       r.depth
FROM ranked r JOIN sizes s USING (area_id)
"""
