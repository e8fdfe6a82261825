"""Conforming incoming rows to a table's declared types and defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.sources.schemas import TableSpec


def empty_as_null(col: str) -> Column:
    """The empty string is no value: it becomes NULL; other text stays as it is."""
    return F.when(F.col(col) == "", F.lit(None)).otherwise(F.col(col))


def conform(df: DataFrame, spec: TableSpec, defaults: dict[str, object] | None = None) -> DataFrame:
    """Cast every declared column (``try_cast``: a value that does not fit becomes
    NULL), turn empty strings into NULL and fill ``defaults`` where no value is given."""
    defaults = defaults or {}
    cols = []
    for name, dtype in spec.columns:
        c = F.col(name).try_cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
        if isinstance(dtype, T.StringType):
            c = F.when(c == "", F.lit(None)).otherwise(c)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]).cast(dtype))
        cols.append(c.alias(name))
    return df.select(*cols)


def length_ok(spec: TableSpec, columns: list[str]) -> Column:
    """True when each listed column is within its declared length (NULL passes)."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.coalesce(F.length(c) <= spec.lengths[c], F.lit(True))
    return ok
