"""Reference SQL for the planning jobs in ``profiles``, for DuckDB."""

from tableshift.operators.profile import WHITE_SPACE_CLASS
from tableshift.plans.profiles import BATCHED_SOURCES, SKEW_KEYS
from tableshift.sources.legacy import ALL_TABLES, LEGACY_SCHEMAS, SNAPSHOT_TABLES
from pyspark.sql import types as T

SOURCE_MAX_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(id) AS max_id, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE id > 0) AS n_positive FROM {t}"
    for t in SNAPSHOT_TABLES
)

KEY_RANGE_BATCHES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, b AS batch, 1000 * b AS range_lo, 1000 * (b + 1) AS range_hi, count(*) AS n_rows "
    f"FROM (SELECT CAST(floor((id - 1) / 1000) AS BIGINT) AS b FROM {t} WHERE id > 0) GROUP BY b"
    for t in BATCHED_SOURCES
)

SCAN_KEY_RANGES_SQL = """
SELECT *, CAST(floor((id - 1) / 1000) AS BIGINT) AS batch FROM legacy_order_items WHERE id > 0
"""


def _profile_row(t: str, f) -> str:
    c = f'"{f.name}"'
    if isinstance(f.dataType, T.StringType):
        blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '{WHITE_SPACE_CLASS}*'))"
        longest = f"CAST(max(length({c})) AS INTEGER)"
    else:
        blank, longest = "CAST(NULL AS BIGINT)", "CAST(NULL AS INTEGER)"
    return (
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, {blank} AS n_blank, {longest} AS max_length FROM {t}"
    )


SOURCE_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_row(t, f) for t in ALL_TABLES for f in LEGACY_SCHEMAS[t].fields
)

JOIN_KEY_SKEW_SQL = "\nUNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(row_number() OVER (ORDER BY n DESC, v ASC) AS INTEGER) AS rank, CAST(v AS VARCHAR) AS value, "
    f"n AS n_rows, CAST(n AS DOUBLE) / (SELECT count(*) FROM {t}) AS share "
    f"FROM (SELECT {c} AS v, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})) WHERE rank <= 10"
    for t, c in SKEW_KEYS
)

EXTRACT_SOURCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id FROM {t}"
    for t in SNAPSHOT_TABLES
)
