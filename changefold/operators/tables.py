"""Stream-to-table operators on one keyed log.

* :func:`latest_by_key` -- last write per key wins, a delete removes the key;
* :func:`compact_log` -- log compaction: latest record per key, deletes kept;
* :func:`table_changes` -- each record with the key's previous value beside it;
* :func:`drop_noop_updates` -- drop records that repeat the previous value;
* :func:`coalesce_updates` -- last record per key and commit interval;
* :func:`tombstone_kinds` -- deletes and upserts apart.

The per-key "latest" steps are aggregates (``max_by`` over ``seq``), which Spark
combines map-side before the shuffle, so a hot key costs one partial row per
input partition rather than all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.ordering import SeqBuckets, previous_row


def latest_by_key(records: DataFrame, carry: list[str], key: str = "key", order: str = "seq") -> DataFrame:
    """Latest row per key by ``order``, with ``carry`` columns; deletes included.

    The caller drops rows whose value marks a delete, *after* this step:
    filtering deletes first would revive the value before the delete.
    """
    cols = [order] + [c for c in carry if c != order]
    latest = records.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last"))
    return latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def live_users(valid_user_records: DataFrame) -> DataFrame:
    """Current users table: key, seq, user (struct id, name, group) for live keys."""
    latest = latest_by_key(valid_user_records, ["user"])
    return latest.where(F.col("user").isNotNull())


def compact_log(log: DataFrame) -> DataFrame:
    """Latest record per non-null key, whatever its value: key, seq, ts, value."""
    latest = latest_by_key(log.where(F.col("key").isNotNull()), ["ts", "value"])
    return latest.select("key", "seq", "ts", "value")


def table_changes(valid_records: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """key, seq, old_value, new_value for each applied record, in per-key seq order.

    ``valid_records`` holds only records that apply (key, seq, value); copies
    with equal ``seq`` count once.
    """
    df = previous_row(valid_records.select("key", "seq", "value"), ["key"], ["seq"], ["seq", "value"], "prev", buckets)
    df = df.where(F.col("prev").isNull() | (F.col("prev.seq") != F.col("seq")))
    return df.select("key", "seq", F.col("prev.value").alias("old_value"), F.col("value").alias("new_value"))


def drop_noop_updates(log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Records whose value differs from the key's previous record: key, seq, value.

    Values compare as text, null equal to null; a key's first record compares
    with null, so a first delete is dropped.  A, B, A keeps all three.
    """
    df = log.where(F.col("key").isNotNull()).select("key", "seq", "value")
    df = previous_row(df, ["key"], ["seq"], ["seq", "value"], "prev", buckets)
    df = df.where(F.col("prev").isNull() | (F.col("prev.seq") != F.col("seq")))
    df = df.where(~F.col("prev.value").eqNullSafe(F.col("value")))
    return df.select("key", "seq", "value")


def coalesce_updates(log: DataFrame, interval: str = "1 second") -> DataFrame:
    """Last record per key and commit interval of ``ts``: key, window_start, seq, value.

    Deletes are kept; values are not parsed.  A late record falls in the
    interval of its own timestamp.
    """
    df = log.where(F.col("key").isNotNull())
    if interval == "1 second":
        start = F.date_trunc("second", F.col("ts"))
    else:
        start = F.window(F.col("ts"), interval).start
    df = df.withColumn("window_start", start)
    latest = df.groupBy("key", "window_start").agg(
        F.max_by(F.struct("seq", "value"), F.col("seq")).alias("_last")
    )
    return latest.select("key", "window_start", F.col("_last.seq").alias("seq"), F.col("_last.value").alias("value"))


def tombstone_kinds(log: DataFrame) -> DataFrame:
    """The log with ``kind``: 'delete' for a null value, else 'upsert', for writing both at once."""
    return log.withColumn("kind", F.when(F.col("value").isNull(), F.lit("delete")).otherwise(F.lit("upsert")))
