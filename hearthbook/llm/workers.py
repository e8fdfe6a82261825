"""Running Arrow functions inside tasks with bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hearthbook.session import ship_package

BATCH_BYTES = 2 << 20


def replace_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with ``columns`` at its end; columns of those names are replaced."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in columns}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], [*kept, *columns])


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
              added: dict[str, T.DataType], keep: list[str] | None = None) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``. The result has the columns
    ``keep`` (all by default) that are not in ``added``, then those of ``added``.

    Batches are cut by bytes as well as by rows, so long texts do not add up in memory.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name not in added]
    schema = T.StructType([*(T.StructField(f.name, f.dataType, True) for f in kept), *(T.StructField(n, t, True) for n, t in added.items())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part in function(batch):
                    yield part.select(names)

    return df.mapInArrow(run, schema)
