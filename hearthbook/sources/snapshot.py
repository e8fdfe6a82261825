"""Publishing a complete set of tables as one snapshot.

Parquet has no multi-table commit, so a snapshot is a new folder per run:
``<root>/<model>/snapshots/<snapshot_id>/<table>``. Tables are written first; the
``_manifest`` (row counts and the next free id) is written last, and only a
snapshot with a committed manifest counts as published. Readers never see a
half-written set, and nothing being read is ever overwritten; a rerun publishes a
newer snapshot that replaces the earlier one as the latest.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("next_id", T.LongType()),
])


def committed(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame | None:
    """Rows of every committed JSON marker matching ``pattern``, with ``_file``.

    Output files only appear once a write job commits, so a marker that can be
    read marks a finished write; ``None`` when nothing matches yet.
    """
    try:
        return spark.read.schema(schema).json(pattern).withColumn("_file", F.input_file_name())
    except AnalysisException:
        return None


def new_snapshot_id() -> str:
    """Sortable by publication time, unique across concurrent writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str, model: str,
            next_id: int | dict[str, int] | None = None) -> str:
    """Write ``tables`` as a new snapshot and return its folder. The manifest with
    each table's row count (read back from what was written) and its next free id
    (one counter for all tables, or one per table) is written after every table
    has been committed."""
    base = f"{root.rstrip('/')}/{model}/snapshots/{new_snapshot_id()}"
    for name, df in tables.items():
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{base}/{name}")
    ids = next_id if isinstance(next_id, dict) else {name: next_id for name in tables}
    counts = [(name, spark.read.parquet(f"{base}/{name}").count(), ids.get(name)) for name in tables]
    spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{base}/{MANIFEST}")
    return base


def manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{snapshot}/{MANIFEST}")


def latest_snapshot(spark: SparkSession, root: str, model: str) -> str | None:
    """The newest snapshot folder of ``model`` whose manifest was committed."""
    marks = committed(spark, f"{root.rstrip('/')}/{model}/snapshots/*/{MANIFEST}", MANIFEST_SCHEMA)
    if marks is None:
        return None
    folder = F.regexp_extract("_file", rf"^(.*)/{MANIFEST}/[^/]+$", 1)
    newest = marks.select(folder.alias("folder")).distinct().orderBy(F.col("folder").desc()).first()
    return newest.folder if newest else None


def read_snapshot(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot}/{table}")
