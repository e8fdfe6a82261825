"""Typed scans of the stored tables and request feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources.schemas import MODELS, SPECS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``<path>/<name>.parquet``, or ``<path>/<name>`` of a published snapshot, with
    the table's declared schema.

    A declared schema skips inference and keeps every column typed as the model
    says; column pruning and filters still reach the Parquet scan.
    """
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(f"{path.rstrip('/')}/{name}{{,.parquet}}")


def load_tables(spark: SparkSession, path: str, model: str) -> dict[str, DataFrame]:
    """All stored tables of a model (``"svc"`` or ``"htl"``), keyed by table name."""
    return {spec.name: read_table(spark, path, spec.name) for spec in MODELS[model]}
