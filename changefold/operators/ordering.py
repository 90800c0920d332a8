"""Order-dependent window steps that stay balanced when one key is hot.

Keyed logs are applied in ``seq`` order per key, which Spark expresses with
windows partitioned by the key.  A plain key-partitioned window sends every
row of a key to one task, so a key holding a third of a log would run in one
task.  These helpers split each key's rows into contiguous ``seq`` ranges
("buckets"): the window runs per (key, bucket) and the few values that cross
a bucket boundary are carried over from a small per-(key, bucket) summary,
joined back on (key, bucket) -- the side the window already partitioned.
With a single bucket they reduce to the plain window.

A bucketed step stores its input, which is read twice.  :func:`hot_keys_apart`
therefore leaves it to the few keys that need it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.workspace import cut_lineage

# Target rows per bucket across all keys; a hot key never puts more than
# about this many rows into one window partition.
DEFAULT_ROWS_PER_BUCKET = 4_000_000

_B = "_seq_bucket"


@dataclass(frozen=True)
class SeqBuckets:
    """Contiguous ``seq`` ranges of equal width over ``[low, low + count * width)``."""

    low: int
    width: int
    count: int
    #: A key with more rows than this needs the buckets.
    rows: int = DEFAULT_ROWS_PER_BUCKET

    def of(self, seq: Column) -> Column:
        idx = F.floor((seq.cast("decimal(38,0)") - F.lit(self.low)) / F.lit(self.width)).cast("bigint")
        return F.least(F.greatest(idx, F.lit(0)), F.lit(self.count - 1))


def arrival_order(df: DataFrame, *columns: str) -> list[str]:
    """``columns`` as the order of ``df``, after ``batch`` when its rows name the micro-batch they arrived in."""
    return [c for c in ("batch",) if c in df.columns] + list(columns)


def plan_buckets(
    seqs: DataFrame, seq_col: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> SeqBuckets | None:
    """Bucket plan for ordering rows by ``seq_col``; None when one bucket suffices.

    Reads only the ``seq`` column: its count, minimum and maximum.
    """
    row = seqs.agg(F.count(seq_col).alias("n"), F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if not n or lo is None:
        return None
    count = max(1, math.ceil(n / rows_per_bucket))
    if count == 1 or hi == lo:
        return None
    width = (int(hi) - int(lo)) // count + 1
    return SeqBuckets(low=int(lo), width=int(width), count=int(count), rows=rows_per_bucket)


def hot_keys_apart(
    tables: list[tuple[DataFrame, str]], step: Callable[..., DataFrame], buckets: SeqBuckets | None
) -> DataFrame:
    """``step(*tables, buckets)`` for the keys with very many rows, ``step(*tables, None)`` for all others.

    ``tables`` come with the column that holds their key; ``step`` treats each
    key on its own.  The tables are read up to three times, so they should be
    stored.  A key is hot when it has more than ``buckets.rows`` rows in all
    tables together, so few keys are, and only these reach the driver.
    """
    frames = [df for df, _ in tables]
    if buckets is None:
        return step(*frames, None)
    keys = reduce(DataFrame.unionAll, [df.select(F.col(key).alias("key")) for df, key in tables])
    sizes = keys.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    hot = [r.key for r in sizes.where(F.col("n") > buckets.rows).collect()]
    if not hot:
        return step(*frames, None)
    few = [df.where(F.col(key).isin(hot)) for df, key in tables]
    rest = [df.where(F.col(key).isNull() | ~F.col(key).isin(hot)) for df, key in tables]
    return step(*few, buckets).unionByName(step(*rest, None))


def _bucketed(df: DataFrame, seq_col: str, buckets: SeqBuckets) -> DataFrame:
    """``df`` with its bucket, computed once for the two reads that follow: the window's and the summary's."""
    return cut_lineage(df.withColumn(_B, buckets.of(F.col(seq_col))), "ordered_step")


def last_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, Column],
    buckets: SeqBuckets | None = None,
    reverse: bool = False,
) -> DataFrame:
    """For each ``out: value`` pair add ``out``: the last non-null ``value`` of an
    earlier row of the same key (with ``reverse``: the first of a later row).

    Rows are ordered by ``order``; its first column must be the seq-like column
    the buckets cut.  Wrap values in a struct when nulls inside them matter, so
    that only "no such row" reads as null.  Rows sharing an order value (exact
    copies) are adjacent and see each other.
    """
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    tmp = {out: f"_{out}_v" for out in values}
    for out, value in values.items():
        df = df.withColumn(tmp[out], value)
    if buckets is None:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
        for out in values:
            df = df.withColumn(out, F.last(tmp[out], ignorenulls=True).over(w))
        return df.drop(*tmp.values())

    df = _bucketed(df, order[0], buckets)
    w = Window.partitionBy(*keys, _B).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    for out in values:
        df = df.withColumn(f"_{out}_local", F.last(tmp[out], ignorenulls=True).over(w))
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if reverse else F.max_by
    tails = df.groupBy(*keys, _B).agg(
        *[pick(F.col(tmp[out]), F.when(F.col(tmp[out]).isNotNull(), rank)).alias(f"_{out}_tail") for out in values]
    )
    wb = Window.partitionBy(*keys).orderBy(F.col(_B).desc() if reverse else F.col(_B).asc())
    wb = wb.rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(
        *keys, _B, *[F.last(f"_{out}_tail", ignorenulls=True).over(wb).alias(f"_{out}_carry") for out in values]
    )
    df = df.join(tails, [*keys, _B], "left")
    for out in values:
        df = df.withColumn(out, F.coalesce(F.col(f"_{out}_local"), F.col(f"_{out}_carry")))
    extra = [f"_{out}_local" for out in values] + [f"_{out}_carry" for out in values]
    return df.drop(_B, *tmp.values(), *extra)


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    out: str = "prev",
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Add ``out``: struct of ``carry`` columns of the previous row of the key, or null."""
    return last_before(df, keys, order, {out: F.struct(*[F.col(c) for c in carry])}, buckets)


def next_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    out: str = "next",
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Add ``out``: struct of ``carry`` columns of the next row of the key, or null."""
    return last_before(df, keys, order, {out: F.struct(*[F.col(c) for c in carry])}, buckets, reverse=True)


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    out: str,
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    sort = [F.col(c) for c in order]
    df = df.withColumn("_rs_v", value)
    if buckets is None:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum("_rs_v").over(w)).drop("_rs_v")
    df = _bucketed(df, order[0], buckets)
    w = Window.partitionBy(*keys, _B).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_rs_local", F.sum("_rs_v").over(w))
    sizes = df.groupBy(*keys, _B).agg(F.sum("_rs_v").alias("_rs_n"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, _B, F.coalesce(F.sum("_rs_n").over(wb), F.lit(0)).alias("_rs_offset"))
    df = df.join(sizes, [*keys, _B], "left")
    return df.withColumn(out, F.col("_rs_local") + F.col("_rs_offset")).drop(
        _B, "_rs_v", "_rs_local", "_rs_offset"
    )


def max_before(
    df: DataFrame,
    keys: list[str],
    seq_col: str,
    value: str,
    out: str,
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's rows with a smaller ``seq_col``.

    Rows with an equal ``seq_col`` (exact copies) never count for each other.
    """
    w = Window.partitionBy(*keys).orderBy(seq_col).rangeBetween(Window.unboundedPreceding, -1)
    if buckets is None:
        return df.withColumn(out, F.max(value).over(w))
    df = _bucketed(df, seq_col, buckets)
    wl = Window.partitionBy(*keys, _B).orderBy(seq_col).rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_mb_local", F.max(value).over(wl))
    tails = df.groupBy(*keys, _B).agg(F.max(value).alias("_mb_tail"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(*keys, _B, F.max("_mb_tail").over(wb).alias("_mb_carry"))
    df = df.join(tails, [*keys, _B], "left")
    best = F.greatest(F.col("_mb_local"), F.col("_mb_carry"))
    return df.withColumn(out, best).drop(_B, "_mb_local", "_mb_carry")


def number_within(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str = "position",
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Add ``out``: 1-based row number of each row within its key, by ``order``.

    ``order`` must be unique within a key.
    """
    if buckets is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
        return df.withColumn(out, F.row_number().over(w))
    return running_sum(df, keys, order, F.lit(1), out, buckets).withColumn(out, F.col(out).cast("int"))


def value_at_rank(values: DataFrame, col: str, k: int, accuracy: int = 1_000_000) -> int | None:
    """The ``k``-th smallest (0-based) distinct value of ``col``, exactly.

    Brackets the rank with Spark's approximate percentile, counts the
    distinct values below the bracket and sorts only the values inside it,
    so no more than about ``4 * n / accuracy`` values reach the driver.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    n = distinct.count()
    if k < 0 or k >= n:
        return None
    slack = 2 * (n // accuracy + 1)
    lo_q = max(0.0, (k - slack) / n)
    hi_q = min(1.0, (k + slack + 1) / n)
    while True:
        lo, hi = distinct.agg(F.percentile_approx(col, [lo_q, hi_q], accuracy)).first()[0]
        lo = lo if lo_q > 0 else None
        hi = hi if hi_q < 1 else None
        below = 0 if lo is None else distinct.where(F.col(col) < lo).count()
        inside = distinct
        if lo is not None:
            inside = inside.where(F.col(col) >= lo)
        if hi is not None:
            inside = inside.where(F.col(col) <= hi)
        idx = k - below
        if idx >= 0:
            picked = inside.orderBy(col).offset(idx).limit(1).collect()
            if picked:
                return picked[0][0]
        lo_q, hi_q = max(0.0, lo_q - 2 * slack / n), min(1.0, hi_q + 2 * slack / n)
