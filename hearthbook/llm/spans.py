"""Marked stretches of a text: arrays of ``start, rank, kind, end`` in code points, the
end exclusive, in order of their start and then of their kind's rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("rank", T.IntegerType()),
                     T.StructField("kind", T.StringType()), T.StructField("end", T.IntegerType())])
SPANS = T.ArrayType(SPAN)


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def report(spans: Column, base: tuple[str, ...]) -> list[Column]:
    """The number of spans of each base kind, a digest of those spans, and all spans."""
    counts = [F.size(of_kinds(spans, (k,))).cast("long").alias(f"n_{k}") for k in base]
    return [*counts, F.sha2(as_text(of_kinds(spans, base)).cast("binary"), 256).alias("base_sha256"), as_text(spans).alias("spans")]
