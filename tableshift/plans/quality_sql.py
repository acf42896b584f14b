"""Reference SQL for the checks in ``quality``, for DuckDB.

Rule and relation lists are written out from the same declarations the jobs
use (``targets``, ``quality``), so the SQL states each check row by row.
"""

from tableshift.operators.checks import rules_from_schema
from tableshift.plans.quality import CODE_SETS, REFERENCES, TARGET_KEYS
from tableshift.plans.shop_sql import TARGETS_CTE
from tableshift.plans.targets import TARGET_ORDER, TARGETS

CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM legacy_users WHERE id > 0 AND email IS NOT NULL
GROUP BY email HAVING count(*) > 1
"""

CHECK_UNIQUE_EMAIL_CI_SQL = """
SELECT lower(rtrim(email, ' ')) AS email_key, count(*) AS n_rows, count(DISTINCT email) AS n_spellings,
       min(id) AS min_id, max(id) AS max_id
FROM legacy_users WHERE id > 0 AND email IS NOT NULL
GROUP BY lower(rtrim(email, ' ')) HAVING count(*) > 1
"""


def _broken(rule) -> str:
    c = f'"{rule.column}"'
    if rule.rule == "not_null":
        return f"{c} IS NULL"
    if rule.rule == "max_length":
        return f"coalesce(length({c}) > {rule.limit}, false)"
    return f"coalesce({c} < -2147483648 OR {c} > 2147483647, false)"


def _key(table: str) -> str:
    return TARGETS[table].key[0] if TARGETS[table].key else "id"


CHECK_COLUMN_CONTRACT_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{r.column}' AS column_name, '{r.rule}' AS rule, "
    f"count(*) FILTER (WHERE {_broken(r)}) AS n_violations FROM {t}"
    for t in TARGET_ORDER
    for r in rules_from_schema(TARGETS[t].schema)
)

LIST_CONTRACT_VIOLATIONS_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({_key(t)} AS BIGINT) AS row_key, '{r.column}' AS column_name, "
    f"'{r.rule}' AS rule, "
    + (f"CAST(length(\"{r.column}\") AS INTEGER)" if r.rule == "max_length" else "CAST(NULL AS INTEGER)")
    + f" AS value_length FROM {t} WHERE {_broken(r)}"
    for t in TARGET_ORDER
    for r in rules_from_schema(TARGETS[t].schema)
)

CHECK_TARGET_KEYS_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {k} IS NULL) AS n_null, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS n_repeated "
    f"FROM {t}"
    for t, k in TARGET_KEYS
)

CHECK_FOREIGN_KEYS_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column, "
    f"count(*) AS n_child_rows, count(*) FILTER (WHERE x.{cc} IS NULL) AS n_null, "
    + (
        f"count(*) FILTER (WHERE x.{cc} IN ({', '.join(map(str, ex))})) AS n_exempt, "
        if ex
        else "CAST(0 AS BIGINT) AS n_exempt, "
    )
    + f"count(*) FILTER (WHERE x.{cc} IS NOT NULL"
    + (f" AND x.{cc} NOT IN ({', '.join(map(str, ex))})" if ex else "")
    + f" AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS n_dangling FROM {c} x"
    for c, cc, p, pc, ex in REFERENCES
)

CHECK_CODE_DOMAINS_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS INTEGER) AS value, count(*) AS n_rows "
    f"FROM {t} WHERE {c} IS NULL OR {c} NOT IN ({', '.join(map(str, codes))}) GROUP BY {c}"
    for t, c, codes in CODE_SETS
)
