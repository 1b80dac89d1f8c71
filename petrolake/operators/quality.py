"""Data-quality report: the source's declared keys, NOT NULL columns and
foreign keys, re-checked on the data.

Uniqueness needs a grouped count on the key (one shuffle of the key column
only); foreign keys are anti-joins of the child's non-NULL values against the
parent's keys, which the planner broadcasts when the parent is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS

REPORT_SCHEMA = "table_name string, rule string, column_name string, violations long"


def _row(df: DataFrame, table: str, rule: str, column: str, violations) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    )


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or occurs more than once."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.agg(
        F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))).alias("v")
    )
    return _row(bad, table, "primary_key", key, F.col("v"))


def not_null_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    bad = df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("v"))
    return _row(bad, table, "not_null", column, F.col("v"))


def foreign_key_violations(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-NULL child values with no parent row."""
    keys = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_pk"], "left_anti"
    )
    bad = orphans.agg(F.count(F.lit(1)).alias("v"))
    return _row(bad, table, "foreign_key", column, F.col("v"))


def integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule (18 for the full source), also when clean."""
    parts = [primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items()]
    parts += [not_null_violations(tables[t], t, c) for t, c in NOT_NULL_COLUMNS]
    parts += [
        foreign_key_violations(tables[t], t, c, tables[p], pk) for t, c, p, pk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


# Equivalent SQL (DuckDB dialect).
def _pk_sql(t: str, k: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{k}' AS column_name, "
        f"CAST(coalesce(sum(CASE WHEN {k} IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})"
    )


def _nn_sql(t: str, c: str) -> str:
    return (
        f"SELECT '{t}', 'not_null', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {t}"
    )


def _fk_sql(t: str, c: str, p: str, pk: str) -> str:
    return (
        f"SELECT '{t}', 'foreign_key', '{c}', CAST(count(*) AS BIGINT) FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    )


INTEGRITY_CHECK_SQL = "\nUNION ALL ".join(
    [_pk_sql(t, k) for t, k in PRIMARY_KEYS.items()]
    + [_nn_sql(t, c) for t, c in NOT_NULL_COLUMNS]
    + [_fk_sql(t, c, p, pk) for t, c, p, pk in FOREIGN_KEYS]
)
