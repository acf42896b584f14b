"""Reference SQL for the whole-database job in ``migration``, for DuckDB."""

from tableshift.operators.checks import rules_from_schema
from tableshift.plans.quality_sql import _broken
from tableshift.plans.shop_sql import TARGETS_CTE
from tableshift.plans.targets import TARGET_ORDER, TARGETS


def _any_broken(table: str) -> str:
    rules = rules_from_schema(TARGETS[table].schema)
    return " OR ".join(_broken(r) for r in rules) if rules else "false"


MIGRATE_ALL_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_any_broken(t)}) AS n_violations FROM {t}"
    for t in TARGET_ORDER
)

RESTART_MIGRATION_SQL = TARGETS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in TARGET_ORDER
)
