"""Global ranks and dense ids without funnelling rows through one task.

A window with no ``partitionBy`` sorts every row in a single task, and one partitioned by
a hot key sorts that key's rows in one. Here rows are range-partitioned by the sort order, the
ordered table is checkpointed (so a retried task sees the same layout), each partition is
counted, and a row's rank is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _laid_out(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` in ``order`` with each row's partition ``_pid`` and position ``_row`` there."""
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    return (df.orderBy(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
            .checkpoint(eager=True))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", start: int | Column = 1) -> DataFrame:
    """Add ``rank_col``: ``start, start+1, ...`` following ``order`` (ties must already
    be broken by ``order`` for the result to be deterministic)."""
    ordered = _laid_out(df, order)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so one task and a broadcast are safe.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (start_col + F.col("_offset") + F.col("_row")).cast("long"))
            .drop("_pid", "_row", "_offset"))


def rank_within(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank",
                size_col: str | None = None) -> DataFrame:
    """Number the rows of every ``group`` value (NULL is a group) from 1 in ``order``, and add
    the group's number of rows as ``size_col`` if named.

    A group lies in consecutive partitions. Its rows meet their offsets by partition and
    group together, so the rows of a hot group stay spread over many tasks."""
    ordered = _laid_out(df, [F.col(group).asc(), *order])
    runs = ordered.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_pid").alias("_p"), F.col(group).alias("_g"), "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_size"))
    same = reduce(Column.__and__, [F.col("_pid") == F.col("_p"), F.col(group).eqNullSafe(F.col("_g"))])
    numbered = ordered.join(runs, same).withColumn(rank_col, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int"))
    if size_col:
        numbered = numbered.withColumn(size_col, F.col("_size"))
    return numbered.drop("_pid", "_row", "_p", "_g", "_first", "_before", "_size")
