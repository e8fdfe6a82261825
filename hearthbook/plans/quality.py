"""Data-quality checks and the ingest step of both models.

Checks run over distinct rows (re-extracted copies count once) and report every
broken rule, not only the first. Ingest keeps exactly the distinct rows without
any violation and quarantines the rest with their rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.dedupe import distinct_rows
from hearthbook.operators.integrity import (broken_rules, duplicate_key_values, missing_references, protected_parents,
                                            row_violations, union_all)
from hearthbook.session import ensure_checkpoint_dir
from hearthbook.sources.schemas import MODELS, TableSpec
from hearthbook.sources.snapshot import publish


def all_row_violations(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Every declared column rule broken by any distinct row of the model's tables."""
    return union_all([row_violations(tables[spec.name], spec) for spec in MODELS[model]])


def _unique_keys(spec: TableSpec) -> list[tuple[str, Column]]:
    """``(key name, key expression)`` of every uniqueness rule of a table."""
    keys = [(key, F.col(key)) for key in spec.unique]
    keys += [(f"{c}_normalized", F.lower(F.trim(c))) for c in spec.normalized_unique]
    return keys


def all_duplicate_keys(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Key values held by more than one distinct row, per table and unique key
    (including keys compared trimmed and lower-cased, such as member emails)."""
    frames = []
    for spec in MODELS[model]:
        rows = distinct_rows(tables[spec.name], [*spec.unique, *spec.normalized_unique])
        for name, expr in _unique_keys(spec):
            frames.append(duplicate_key_values(rows, spec.name, name, expr))
    return union_all(frames)


def all_orphans(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Distinct child rows whose referenced parent does not exist."""
    frames = []
    for spec in MODELS[model]:
        for column, parent, parent_column, relation in spec.references:
            frames.append(missing_references(tables[spec.name], spec.key, column, tables[parent], parent_column,
                                             relation))
    return union_all(frames)


def all_protected_parents(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Per declared reference, the parents that existing children protect from
    deletion, with the number of distinct children."""
    return protected_parents([(spec.name, tables[spec.name], column, parent, tables[parent], parent_column)
                              for spec in MODELS[model] for column, parent, parent_column, _ in spec.references])


def flag_rows(tables: dict[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Distinct rows of one table with ``_rules``: every rule they break (column
    rules, duplicated unique keys, missing parents). Keys count as stored; values that only
    match trimmed and lower-cased break no rule."""
    rows = tables[spec.name].distinct().withColumn("_rules", broken_rules(spec))
    for name in spec.unique:
        dups = (duplicate_key_values(rows, spec.name, name, F.col(name))
                .select(F.col("key_value").alias("_dup"), F.lit(f"{name}_duplicate").alias("_dup_rule")))
        rows = (rows.join(dups, F.col(name).cast("string") == F.col("_dup"), "left")
                .withColumn("_rules", F.when(F.col("_dup_rule").isNull(), F.col("_rules"))
                            .otherwise(F.array_append("_rules", F.col("_dup_rule"))))
                .drop("_dup", "_dup_rule"))
    for column, parent, parent_column, relation in spec.references:
        parents = (tables[parent].select(F.col(parent_column).alias("_parent")).distinct()
                   .withColumn("_found", F.lit(True)))
        rows = (rows.join(parents, F.col(column) == F.col("_parent"), "left")
                .withColumn("_rules", F.when(F.col("_found").isNull() & F.col(column).isNotNull(),
                                             F.array_append("_rules", F.lit(relation))).otherwise(F.col("_rules")))
                .drop("_parent", "_found"))
    return rows


def similar_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose keys equal another row's only after trimming and lower-casing: ``key_name,
    key_value`` and the row's key, one row each. They are reported, not quarantined."""
    frames = []
    for column in spec.normalized_unique:
        named = rows.distinct().select(F.col(spec.key), F.col(column).alias("stored"), F.lower(F.trim(column)).alias("key_value"))
        # Written out first: the join then shuffles both sides itself and can split a hot value.
        shared = (named.groupBy("key_value").agg(F.min("stored").alias("a"), F.max("stored").alias("b"))
                  .filter("a < b").select("key_value").checkpoint())
        frames.append(named.join(shared, "key_value").select(F.lit(f"{column}_normalized").alias("key_name"), "key_value", spec.key))
    return union_all(frames)


def ingest(spark: SparkSession, tables: dict[str, DataFrame], model: str, out_root: str) -> tuple[DataFrame, str]:
    """Check the model's tables, publish the clean rows, the quarantined rows (with their
    rules) and rows with similar keys as one snapshot, and return the per-table summary and
    the snapshot folder. Each table is checked once and written before it is split."""
    ensure_checkpoint_dir(spark)
    outputs: dict[str, DataFrame] = {}
    for spec in MODELS[model]:
        if spec.normalized_unique:
            outputs[f"similar_{spec.name}"] = similar_keys(tables[spec.name], spec)
        flagged = flag_rows(tables, spec).checkpoint()
        outputs[spec.name] = flagged.filter(F.size("_rules") == 0).drop("_rules")
        outputs[f"quarantine_{spec.name}"] = flagged.filter(F.size("_rules") > 0)
    snapshot = publish(spark, outputs, out_root, f"ingest_{model}")
    rows = []
    for spec in MODELS[model]:
        read = tables[spec.name].count()
        clean = spark.read.parquet(f"{snapshot}/{spec.name}").count()
        quarantined = spark.read.parquet(f"{snapshot}/quarantine_{spec.name}").count()
        rows.append((spec.name, read, read - clean - quarantined, quarantined, clean))
    summary = spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_repeated long, rows_quarantined long, rows_clean long")
    return summary, snapshot
