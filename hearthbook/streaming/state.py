"""Versioned state of a streaming job, kept as Parquet tables in a shared folder.

Every micro-batch writes its tables into a new folder ``v<batch>-<attempt>`` and
commits it by writing a ``_committed`` marker last. On restart the newest
committed version is the state; a replayed micro-batch that was already
committed is skipped, so outcomes are neither lost nor repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.sources.snapshot import committed

_MARK = "_committed"
_MARK_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("tables", T.StringType())])


class VersionedState:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[tuple[int, str, tuple[str, ...]]]:
        """Committed versions as ``(batch_id, folder, tables)``, oldest first."""
        marks = committed(self.spark, f"{self.root}/v*/{_MARK}", _MARK_SCHEMA)
        if marks is None:
            return []
        folder = F.regexp_extract("_file", rf"^(.*)/{_MARK}/[^/]+$", 1)
        rows = marks.select("batch_id", "tables", folder.alias("folder")).collect()
        # Paths come back as URIs; keep them as given so they read back the same.
        return sorted((r.batch_id, r.folder, tuple(r.tables.split(","))) for r in rows)

    def latest(self) -> tuple[int | None, str | None]:
        v = self.versions()
        return (v[-1][0], v[-1][1]) if v else (None, None)

    def table(self, folder: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{folder}/{name}")

    def parts(self, name: str) -> list[str]:
        """Folders of an append-only table across all committed versions."""
        return [f"{folder}/{name}" for _, folder, tables in self.versions() if name in tables]

    def new_folder(self, batch_id: int) -> str:
        """A folder for the next version, which counts only once it is marked."""
        return f"{self.root}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def write(self, folder: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a version and return it as stored."""
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def mark(self, folder: str, batch_id: int, names: Iterable[str]) -> None:
        """Commit a version whose tables are all written."""
        self.spark.createDataFrame([(batch_id, ",".join(names))], _MARK_SCHEMA).coalesce(1) \
            .write.mode("errorifexists").json(f"{folder}/{_MARK}")

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> str:
        folder = self.new_folder(batch_id)
        for name, df in tables.items():
            self.write(folder, name, df)
        self.mark(folder, batch_id, tables)
        return folder
