"""Declared-rule checks over whole tables: column rules, key uniqueness and
references. Each check is one pass over the data with built-in expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.dedupe import distinct_rows
from hearthbook.sources.schemas import TableSpec


def rule_checks(spec: TableSpec) -> list[tuple[str, Column]]:
    """``(rule name, broken?)`` for every declared column rule of ``spec``.

    A check on a NULL value passes; only NOT NULL flags NULLs.
    """
    checks: list[tuple[str, Column]] = []
    for c in spec.not_null:
        checks.append((f"{c}_not_null", F.col(c).isNull()))
    for c, n in spec.lengths.items():
        checks.append((f"{c}_length", F.coalesce(F.length(c) > n, F.lit(False))))
    for c, values in spec.allowed.items():
        checks.append((f"{c}_allowed", F.coalesce(~F.col(c).isin(*values), F.lit(False))))
    for c, (lo, hi, lo_inc, hi_inc) in spec.ranges.items():
        bad = F.lit(False)
        if lo is not None:
            bad = bad | ((F.col(c) < lo) if lo_inc else (F.col(c) <= lo))
        if hi is not None:
            bad = bad | ((F.col(c) > hi) if hi_inc else (F.col(c) >= hi))
        checks.append((f"{c}_range", F.coalesce(bad, F.lit(False))))
    for earlier, later, name in spec.ordered:
        checks.append((name, F.coalesce(F.col(earlier) >= F.col(later), F.lit(False))))
    return checks


def broken_rules(spec: TableSpec) -> Column:
    """An array with the names of the rules a row breaks (empty when clean)."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rule_checks(spec)]))


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, row_id, rule`` for every rule a distinct row breaks."""
    return (df.select(F.col(spec.key).alias("row_id"), F.explode(broken_rules(spec)).alias("rule"))
            .distinct()
            .select(F.lit(spec.name).alias("table_name"), "row_id", "rule"))


def duplicate_key_values(distinct_rows: DataFrame, table: str, key_name: str, key: Column) -> DataFrame:
    """Key values held by two or more distinct rows, with the number of rows.
    Partial aggregation keeps a value held by very many rows cheap."""
    return (distinct_rows.select(key.alias("_k")).filter(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    F.col("_k").cast("string").alias("key_value"), "rows"))


def missing_references(child: DataFrame, child_id: str, column: str, parent: DataFrame, parent_column: str,
                       relation: str) -> DataFrame:
    """Distinct child rows whose ``column`` has no parent: ``relation, child_id, parent_id``."""
    parents = parent.select(F.col(parent_column).alias(column))
    return (child.select(child_id, column).filter(F.col(column).isNotNull()).distinct()
            .join(parents, column, "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(child_id).alias("child_id"),
                    F.col(column).alias("parent_id")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def protected_parents(references: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Parents that cannot be deleted while children refer to them: ``parent_table,
    parent_id, child_table, children`` (distinct child rows per parent), for references
    given as ``(child table, its rows, column, parent table, its rows, parent column)``.

    Parents count as 0 and children as 1 in one aggregate over all references. It is combined
    map-side, so a parent with very many children stays cheap, and its rows are dealt evenly.
    """
    ends = []
    for i, (_, child, column, _, parent, parent_column) in enumerate(references):
        children = distinct_rows(child.filter(F.col(column).isNotNull()), [column])
        ends += [rows.select(F.lit(i).alias("_reference"), F.col(c).alias("parent_id"), F.lit(n).cast("long").alias("_child"))
                 for rows, c, n in ((children, column, 1), (parent, parent_column, 0))]
    counted = (union_all(ends).groupBy("_reference", "parent_id").agg(F.sum("_child").alias("children"), F.min("_child").alias("_least"))
               .filter((F.col("children") > 0) & (F.col("_least") == 0)))
    child_name, parent_name = (F.array(*[F.lit(r[k]) for r in references])[F.col("_reference")] for k in (0, 3))
    return counted.select(parent_name.alias("parent_table"), "parent_id", child_name.alias("child_table"), "children")
