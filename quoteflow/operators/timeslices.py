"""Skew-safe ordered processing per key: split each key's events into time buckets.

A window function partitioned by a key alone sends all of a key's events to
one task; if one user or product holds a third of all rows, that task holds
a third of the data. Instead, events are partitioned by (key, time bucket).
Detectors that only look a bounded time back (or ahead) stay exact: each
bucket also receives copies ("halo" rows) of the neighbouring bucket's
events that lie within the bound of its edge. Running counts across buckets
are assembled from per-bucket totals, which are one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_bucket"
NATIVE_COL = "_native"
DEFAULT_BUCKET_US = 3600 * 1_000_000


def interval_us(text: str) -> int:
    """'2 seconds', '15 minutes', '1 hour' or '500 ms' as microseconds."""
    n, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"m": 1_000, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(n) * scale)


def bucket_of(ts: Column, bucket_us: int) -> Column:
    t = F.unix_micros(ts)
    return ((t - F.pmod(t, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")


def with_buckets(df: DataFrame, time_col: str, bucket_us: int = DEFAULT_BUCKET_US,
                 halo_before_us: int = 0, halo_after_us: int = 0) -> DataFrame:
    """Tag each event with its bucket, plus halo copies in neighbouring buckets.

    An event is copied into the next bucket when it lies within
    `halo_before_us` of that bucket's start (for look-back detectors), and
    into the previous bucket when it lies within `halo_after_us` of its own
    bucket's start (for look-ahead detectors). Copies have _native = false.
    """
    if halo_before_us > bucket_us or halo_after_us > bucket_us:
        raise ValueError("the bucket must be at least as wide as the look-back or look-ahead")
    t = F.unix_micros(F.col(time_col))
    b = bucket_of(F.col(time_col), bucket_us)
    start = b * F.lit(bucket_us)
    tags = [F.struct(b.alias("b"), F.lit(True).alias("n"))]
    if halo_before_us:
        tags.append(F.when(start + F.lit(bucket_us) - t <= F.lit(halo_before_us),
                           F.struct((b + 1).alias("b"), F.lit(False).alias("n"))))
    if halo_after_us:
        tags.append(F.when(t - start < F.lit(halo_after_us),
                           F.struct((b - 1).alias("b"), F.lit(False).alias("n"))))
    arr = F.filter(F.array(*tags), lambda x: x.isNotNull()) if len(tags) > 1 else F.array(*tags)
    out = df.withColumn("_tag", F.explode(arr))
    return (out.withColumn(BUCKET_COL, F.col("_tag.b")).withColumn(NATIVE_COL, F.col("_tag.n"))
            .drop("_tag"))


def previous_within(df: DataFrame, keys: list[str], order: list, time_col: str, within: str,
                    cols: list[str], offset: int = 1,
                    bucket_us: int | None = None) -> DataFrame:
    """Each event with columns of its `offset`-th predecessor, when that one is
    less than `within` earlier; otherwise those columns are null.

    Exact because a predecessor that close lies in the event's bucket or in
    the halo copied from the previous bucket.
    """
    w_us = interval_us(within)
    bucket_us = max(bucket_us or DEFAULT_BUCKET_US, w_us)
    x = with_buckets(df, time_col, bucket_us, halo_before_us=w_us)
    w = Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
    prev_t = F.lag(F.unix_micros(F.col(time_col)), offset).over(w)
    close = prev_t.isNotNull() & (F.unix_micros(F.col(time_col)) - prev_t < F.lit(w_us))
    for c in cols:
        x = x.withColumn(f"prev_{c}", F.when(close, F.lag(c, offset).over(w)))
    return x.filter(F.col(NATIVE_COL)).drop(BUCKET_COL, NATIVE_COL)


def running_counts(df: DataFrame, keys: list[str], order: list, flags: dict,
                   time_col: str, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """For each flag, the number of the key's events with that flag true at or
    before each event, in `order` (which must start with `time_col`).

    Computed in one pass: running sums per (key, bucket), offset by the sums
    of the key's earlier buckets (one row per key and bucket).
    """
    x = df.withColumn(BUCKET_COL, bucket_of(F.col(time_col), bucket_us))
    for name, flag in flags.items():
        x = x.withColumn(f"_f_{name}", F.when(flag, 1).otherwise(0))
    w_local = (Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in flags:
        x = x.withColumn(f"_l_{name}", F.sum(f"_f_{name}").over(w_local))
    totals = x.groupBy(*keys, BUCKET_COL).agg(*[F.sum(f"_f_{n}").alias(f"_n_{n}") for n in flags])
    w_prev = (Window.partitionBy(*keys).orderBy(BUCKET_COL)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, BUCKET_COL, *[
        F.coalesce(F.sum(f"_n_{n}").over(w_prev), F.lit(0)).alias(f"_o_{n}") for n in flags])
    out = x.join(offsets, [*keys, BUCKET_COL], "inner")
    for name in flags:
        out = out.withColumn(name, (F.col(f"_l_{name}") + F.col(f"_o_{name}")).cast("long"))
    drop = [f"_{p}_{n}" for n in flags for p in ("f", "l", "o")]
    return out.drop(*drop, BUCKET_COL)
