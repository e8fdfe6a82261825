"""Splitting an ordered request feed into independent islands.

Requests that handle the same entity, ask for the same unique value or overlap
in time can change each other's outcome; requests in different connected groups
of that relation cannot. Each island is then replayed in request order on its own
(see :func:`fold_islands`), so the work spreads over all tasks and no group is
larger than the requests that genuinely interact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.components import connected_components

# Node ids of different kinds share one long space: kind in the low bits.
_KINDS = {"request": 0, "entity": 1, "value": 2}
_HASH_MASK = (1 << 60) - 1


def node(kind: str, value: Column) -> Column:
    """A graph node id for a request seq, an entity id, a unique value (hashed), ..."""
    if kind == "value":
        value = F.xxhash64(value).bitwiseAND(F.lit(_HASH_MASK))
    return value.cast("long") * 4 + _KINDS[kind]


def islands(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, island`` for every node (long ``node`` column) given ``a, b`` edges."""
    return connected_components(nodes, edges).withColumnRenamed("component", "island")


ROWS_PER_PARTITION = 20000


def fold_islands(rows: DataFrame, fold, schema) -> DataFrame:
    """Run ``fold`` once per island of ``rows``: it receives the island's rows as a
    list of dicts and returns a list of output tuples in ``schema`` order.

    Rows are hash-partitioned by island into an explicit number of partitions
    (sized from the row count, so adaptive execution does not merge this
    compute-heavy step into a single task) and sorted within partitions; each
    partition then streams through ``mapInPandas``, islands are cut out of the
    Arrow batches in order (one split across batches is carried over), and memory
    stays bounded by a batch plus the largest island.
    """
    from hearthbook.session import ship_package

    spark = rows.sparkSession
    ship_package(spark)
    parallelism = spark.sparkContext.defaultParallelism
    partitions = max(parallelism, -(-rows.count() // ROWS_PER_PARTITION))
    ordered = rows.repartition(partitions, "island").sortWithinPartitions("island")
    return ordered.mapInPandas(_island_runner(fold, schema), schema)


def _island_runner(fold, schema):
    import pandas as pd

    names = [f.name for f in schema.fields]

    def run(batches):
        carry: list = []
        for pdf in batches:
            records = carry + pdf.to_dict("records")
            if not records:
                continue
            last = records[-1]["island"]
            out: list = []
            group: list = []
            current = None
            cut = len(records)
            while cut > 0 and records[cut - 1]["island"] == last:
                cut -= 1
            for rec in records[:cut]:
                if rec["island"] != current and group:
                    out.extend(fold(group))
                    group = []
                current = rec["island"]
                group.append(rec)
            if group:
                out.extend(fold(group))
            carry = records[cut:]
            if out:
                yield pd.DataFrame(out, columns=names)
        if carry:
            yield pd.DataFrame(fold(carry), columns=names)

    return run
