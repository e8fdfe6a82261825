"""Interval overlap joins that stay balanced when one key holds many intervals.

An equi-join on the key alone compares every pair of a hot key's intervals in one
task. Here each interval is also tagged with the time buckets it covers, the join
runs on ``(key, bucket)``, and each overlapping pair is kept only in the bucket that
holds the start of the shared interval, so it appears exactly once. Work per task is
then bounded by how many intervals share a bucket, which tracks the true number of
overlaps rather than the key's total size.

Buckets come in several widths, each ``STEP`` times the one before. An interval lives at
the narrowest width at which it covers few buckets, so one that never ends is a few
rows. Two intervals of different widths meet at the wider one; the shorter interval
visits only the widths at which the other side has intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.timecols import overlaps, seconds_between, ts_lit


def _epoch_seconds(col: Column) -> Column:
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


MIN_BUCKET_SECONDS = 60
MAX_BUCKET_SECONDS = 30 * 86400
STEP = 8  # each width of buckets is this many times the one before
SPAN = 32  # an interval longer than this many buckets lives at a wider one
LEVELS = 12  # enough for the years 1 to 9999 from buckets of one minute
BROADCAST_ROWS = 1_000_000


def bucket_width(df: DataFrame, start: str, end: str) -> int:
    """A bucket width suited to the data: the approximate median interval length,
    rounded up to whole minutes and kept between one minute and thirty days.

    Intervals then span about two buckets, and a bucket holds roughly the intervals
    that are open at the same time, so candidate pairs track real overlaps. The
    result never depends on the width; only the balance of work does.
    """
    return _measure(df, start, end)[0]


def _measure(df: DataFrame, start: str, end: str) -> tuple[int, int]:
    """The bucket width suited to the data, and the greatest length of an interval."""
    length = seconds_between(F.col(start), F.col(end))
    found = df.filter(length > 0).agg(F.percentile_approx(length, 0.5, 1000).alias("median"), F.max(length).alias("longest")).first()
    if found.median is None:
        return 86400, 0
    minutes = -(-int(found.median) // 60)
    return int(min(max(minutes * 60, MIN_BUCKET_SECONDS), MAX_BUCKET_SECONDS)), int(found.longest)


def with_buckets(df: DataFrame, start: str, end: str, bucket_seconds: int, out: str = "_bucket") -> DataFrame:
    """One row per interval and bucket it covers. A reversed or empty interval gets
    only the bucket of its start."""
    s = _epoch_seconds(F.col(start))
    e = _epoch_seconds(F.col(end))
    first = F.floor(s / bucket_seconds)
    last = F.floor((F.greatest(s, e - 1)) / bucket_seconds)
    return df.withColumn(out, F.explode(F.sequence(first.cast("long"), last.cast("long"))))


def within_reach(df: DataFrame, start: str, end: str, others: DataFrame, other_start: str, other_end: str) -> DataFrame:
    """Rows of ``df`` that lie in the time range that ``others`` cover as a whole; no other
    row can overlap one of them. The range is two literals, so it reaches the scan."""
    low, high = others.agg(F.min(other_start), F.max(other_end)).first()
    if low is None or high is None:
        return df.limit(0)
    return df.filter(overlaps(start, end, ts_lit(str(low)), ts_lit(str(high))))


def _level(start: str, end: str, width: int) -> Column:
    """How many times the bucket width grows until the interval covers few buckets."""
    length = seconds_between(F.col(start), F.col(end))
    return F.greatest(F.lit(0), F.ceil(F.log(float(STEP), length / (SPAN * width)))).cast("int")


def _levels(df: DataFrame, start: str, end: str, width: int, longest: int | None = None) -> set[int]:
    """Levels at which intervals of ``df`` live; no pass over them if even the longest is short."""
    if longest is not None and longest <= SPAN * width:
        return {0}
    return set(df.agg(F.collect_set(_level(start, end, width))).first()[0])


def _place(df: DataFrame, start: str, end: str, places: list[tuple[Column, int, Column | None]]) -> DataFrame:
    """One row per bucket ``(_width, _home, _bucket)`` of each place ``(width, home,
    condition)`` whose condition, if any, the interval meets. Intervals without both ends get none."""
    if len(places) == 1 and places[0][2] is None:
        placed = df.select("*", places[0][0].cast("long").alias("_width"), F.lit(places[0][1]).alias("_home"))
    else:
        options = [F.struct(width.cast("long").alias("_width"), F.lit(home).alias("_home")) for width, home, _ in places]
        options = [o if condition is None else F.when(condition, o) for o, (_, _, condition) in zip(options, places)]
        options = F.array(*options) if options else F.array().cast("array<struct<_width: bigint, _home: int>>")
        placed = df.select("*", F.explode(options).alias("_at")).filter("_at is not null").select(*df.columns, "_at.*")
    s, e = _epoch_seconds(F.col(start)), _epoch_seconds(F.col(end))
    first, last = (F.floor(t / F.col("_width")).cast("long") for t in (s, F.greatest(s, e - 1)))
    return placed.select("*", F.explode(F.sequence(first, last)).alias("_bucket"))


def _meeting_places(level: Column, width: int, side: int, mine: set[int], theirs: set[int]) -> list[tuple[Column, int, Column | None]]:
    """Where intervals of one side (1 or 2) meet those of the other: at home 0 those of the
    same width, at their own home the shorter ones, and at the other's home the longer ones."""
    own = (F.lit(width) * F.pow(F.lit(STEP), level)).cast("long") if len(mine) > 1 else F.lit(width * STEP ** max(mine, default=0))
    places = [(own, 0, None if mine <= theirs else level.isin(*theirs))] if mine & theirs else []
    if theirs and max(mine, default=0) > min(theirs):
        places.append((own, side, level > min(theirs)))
    return places + [(F.lit(width * STEP ** m), 3 - side, level < m) for m in sorted(theirs) if mine and m > min(mine)]


def near_rows(df: DataFrame, key: str, start: str, end: str, others: DataFrame, other_start: str, other_end: str,
              bucket_seconds: int = 86400) -> DataFrame:
    """Rows of ``df`` that share ``key`` and a time bucket with a row of ``others``, which is
    the smaller side; no other row can overlap one of them. A row comes back once for each
    such bucket. ``df`` is read within the time range of ``others`` and not shuffled, unless
    ``others`` is too large to be sent to every task."""
    level = _level(other_start, other_end, bucket_seconds)
    found = others.agg(F.min(other_start).alias("low"), F.max(other_end).alias("high"), F.count(F.lit(1)).alias("n"),
                       F.collect_set(level).alias("levels")).first()
    if found.low is None or found.high is None:
        return df.limit(0)
    widths = [F.lit(bucket_seconds * STEP ** m) for m in range(LEVELS)]
    asked = [(widths[m], 1, level <= m) for m in range(LEVELS)] + [(widths[m], 2, level == m) for m in found.levels if m]
    touched = _place(others.select(key, other_start, other_end), other_start, other_end, asked).select(key, "_width", "_home", "_bucket").distinct()
    if found.n * (SPAN + 2 * LEVELS) <= BROADCAST_ROWS:
        touched = F.broadcast(touched)
    mine = _level(start, end, bucket_seconds)
    own = (F.lit(bucket_seconds) * F.pow(F.lit(STEP), mine)).cast("long")
    held = [(own, 1, None)] + [(widths[m], 2, mine < m) for m in found.levels if m]
    reached = df.filter(overlaps(start, end, ts_lit(str(found.low)), ts_lit(str(found.high))))
    return _place(reached, start, end, held).join(touched, [key, "_width", "_home", "_bucket"], "left_semi").select(*df.columns)


def overlap_join(left: DataFrame, right: DataFrame, key: str, left_start: str, left_end: str,
                 right_start: str, right_end: str, bucket_seconds: int | None = 86400) -> DataFrame:
    """Inner join of ``left`` and ``right`` rows with equal ``key`` whose half-open
    intervals overlap: ``left_start < right_end`` and ``right_start < left_end``.

    Column names of the two sides must differ except for ``key``. Each matching pair
    is returned once. ``bucket_seconds=None`` picks the narrowest width from ``right``.
    Both sides are read once beforehand to see which widths they need.
    """
    if bucket_seconds is None:
        bucket_seconds, longest = _measure(right, right_start, right_end)
    else:
        longest = None
    return _join_at(left, right, key, (left_start, left_end), (right_start, right_end), bucket_seconds,
                    _levels(left, left_start, left_end, bucket_seconds), _levels(right, right_start, right_end, bucket_seconds, longest))


def _join_at(left: DataFrame, right: DataFrame, key: str, left_ends: tuple[str, str], right_ends: tuple[str, str],
             width: int, left_levels: set[int], right_levels: set[int]) -> DataFrame:
    (left_start, left_end), (right_start, right_end) = left_ends, right_ends
    lb = _place(left, *left_ends, _meeting_places(_level(*left_ends, width), width, 1, left_levels, right_levels))
    rb = _place(right, *right_ends, _meeting_places(_level(*right_ends, width), width, 2, right_levels, left_levels))
    overlap_start = F.greatest(F.col(left_start), F.col(right_start))
    return (lb.join(rb, [key, "_width", "_home", "_bucket"])
            .filter((F.col(left_start) < F.col(right_end)) & (F.col(right_start) < F.col(left_end)))
            .filter(F.floor(_epoch_seconds(overlap_start) / F.col("_width")) == F.col("_bucket"))
            .drop("_width", "_home", "_bucket"))


def self_overlap_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str,
                       bucket_seconds: int | None = 86400) -> DataFrame:
    """Pairs ``(a, b)`` of different rows with equal ``key`` and overlapping
    intervals, once each with ``a.id < b.id``. Columns come back suffixed ``_a`` and
    ``_b`` (the key unsuffixed). ``bucket_seconds=None`` picks the width from the data."""
    if bucket_seconds is None:
        bucket_seconds, longest = _measure(df, start, end)
    else:
        longest = None
    cols = [c for c in df.columns if c != key]
    a = df.select(key, *[F.col(c).alias(f"{c}_a") for c in cols])
    b = df.select(key, *[F.col(c).alias(f"{c}_b") for c in cols])
    levels = _levels(df, start, end, bucket_seconds, longest)
    pairs = _join_at(a, b, key, (f"{start}_a", f"{end}_a"), (f"{start}_b", f"{end}_b"), bucket_seconds, levels, levels)
    return pairs.filter(F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
