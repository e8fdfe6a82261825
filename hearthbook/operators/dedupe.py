"""Removal of repeated deliveries and re-extracted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    Projecting first keeps wide unused columns (long free-text reasons) out of the
    shuffle; the partial aggregate drops most copies before rows leave their task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys(keys + list(columns)))
    return df.dropDuplicates(keys)


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every distinct row of ``df``, rows counted as ``df.distinct()`` does.

    The other columns only tell rows apart, so they are compared by a 128-bit hash: rows
    stay a few bytes long in the shuffle and in memory however long their texts are.
    """
    kept = list(dict.fromkeys(columns))
    others = [c for c in df.columns if c not in kept]
    # Hashes skip NULL; the flags tell (NULL, x) from (x, NULL).
    values = [*(F.col(c) for c in others), *(F.col(c).isNull() for c in others)]
    return (df.select(*kept, F.xxhash64(F.lit(0), *values).alias("_hash_a"), F.xxhash64(F.lit(1), *values).alias("_hash_b"))
            .distinct().select(*kept))
