"""Data-quality checks: row-count gates, null counts, contract rules and key reports.

Every check is one aggregate pass over its table producing a small report
DataFrame; gates that must stop a load raise ``QualityError`` from the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start


class QualityError(RuntimeError):
    """A check that gates a load failed."""


def row_counts_by_run(df: DataFrame, source: str, ts: str = "fetched_at", weight: Column | None = None) -> DataFrame:
    """``source, run_hour, rows, passed`` per distinct hour of ``ts``; ``weight`` counts items per row."""
    w = weight if weight is not None else F.lit(1)
    agg = df.groupBy(hour_start(ts).alias("run_hour")).agg(F.sum(w).cast("bigint").alias("rows"))
    return agg.select(F.lit(source).alias("source"), "run_hour", "rows", (F.col("rows") > 0).alias("passed"))


def check_row_counts(tables: dict[str, DataFrame], where: str | None = None) -> DataFrame:
    """``table_name, rows, passed`` for each table under an optional SQL predicate."""
    reports = []
    for name, df in tables.items():
        rows = df.where(F.expr(where)) if where else df
        reports.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", (F.col("rows") > 0).alias("passed")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def null_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """``table_name, column_name, rows, nulls, failed`` for each top-level column, in one pass."""
    columns = columns or df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns],
    )
    long = agg.selectExpr(
        "__rows as rows",
        "stack({}, {}) as (column_name, nulls)".format(
            len(columns), ", ".join(f"'{c}', `{c}`" for c in columns)),
    )
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "rows",
                       F.col("nulls").cast("bigint").alias("nulls"), (F.col("nulls") > 0).alias("failed"))


def check_contract(df: DataFrame, source: str, not_null: list[str],
                   max_length: dict[str, int] | None = None) -> DataFrame:
    """``source, rule, violations`` for not-null rules and optional maximum lengths (in code points)."""
    rules: dict[str, Column] = {}
    for c in not_null:
        rules[f"not_null:{c}"] = F.count_if(F.col(c).isNull())
    for c, n in (max_length or {}).items():
        rules[f"max_length_{n}:{c}"] = F.count_if(F.char_length(F.col(c)) > n)
    agg = df.agg(*[expr.alias(name.replace(":", "__")) for name, expr in rules.items()])
    stacked = agg.selectExpr("stack({}, {}) as (rule, violations)".format(
        len(rules), ", ".join(f"'{name}', `{name.replace(':', '__')}`" for name in rules)))
    return stacked.select(F.lit(source).alias("source"), "rule", F.col("violations").cast("bigint"))


def violated_rules(not_null: list[str], max_length: dict[str, int] | None = None) -> Column:
    """Per row: the array of rule names the row breaks (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    checks += [F.when(F.char_length(F.col(c)) > n, F.lit(f"max_length_{n}:{c}"))
               for c, n in (max_length or {}).items()]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct key values held by more than one row (as ``duplicates``)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("duplicates"))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, distinct: bool = False) -> DataFrame:
    """Child rows (or distinct child keys) whose key has no parent row (as ``orphans``)."""
    c = child.select(key)
    if distinct:
        c = c.distinct()
    parents = parent.select(key).distinct()
    return c.join(parents, key, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))


def require(report: DataFrame, passed_col: str = "passed") -> None:
    """Raise ``QualityError`` when any report row did not pass."""
    failed = report.where(~F.col(passed_col)).limit(5).collect()
    if failed:
        raise QualityError(f"quality gate failed: {[r.asDict() for r in failed]}")
