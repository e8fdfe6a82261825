"""Setting aside the rows of a large table that a small change set cannot touch.

Joining changes to a table shuffles all of it, although most rows only pass through. Here a
filter of fixed size, sent to every task, recognizes most of those rows where they lie. It keeps
one bit for each hashed key value, so it may take a row for touched that is not, never the reverse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.integrity import union_all
from hearthbook.session import ensure_checkpoint_dir

FILTER_BITS = 1 << 26  # 8 MB; a million values fill one bit in 67


def _spot(column: str) -> tuple[Column, Column]:
    """The word of 64 bits that a value's bit lies in, and its place there."""
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    return F.shiftright(bit, 6).alias("_word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("_place")


def split_touched(df: DataFrame, values: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(touched, rest)``, which together are the rows of ``df``. ``values`` gives, for some
    columns of ``df``, a table whose only column lists values; every row that holds one of them
    is in ``touched``, and few others are. Neither part is shuffled."""
    ensure_checkpoint_dir(df.sparkSession)
    spots = [listed.filter(F.col(listed.columns[0]).isNotNull()).select(F.lit(column).alias("_column"), *_spot(listed.columns[0]))
             for column, listed in values.items()]
    words = (union_all(spots).groupBy("_column", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits")).checkpoint())
    marked, touched = df, F.lit(False)
    for i, column in enumerate(values):
        word, place = _spot(column)
        own = words.filter(F.col("_column") == column).select(F.col("_word").alias(f"_word_{i}"), F.col("_bits").alias(f"_bits_{i}"))
        marked = marked.join(F.broadcast(own), word == F.col(f"_word_{i}"), "left")
        touched = touched | F.coalesce(F.getbit(f"_bits_{i}", place) == 1, F.lit(False))
    return marked.filter(touched).select(*df.columns), marked.filter(~touched).select(*df.columns)
