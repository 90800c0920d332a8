"""Checks and reports over keyed logs: volume, skew, ordering, size and validity.

Each function takes one log (or a mapping of log name to log) and returns a
small report DataFrame.  All of them are aggregates or row-local filters, so
they run in one pass with map-side combining; none collects rows to the
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import json_codec as J
from changefold.operators.ordering import max_before
from changefold.sources.logs import value_bytes


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_records(logs: dict[str, DataFrame]) -> DataFrame:
    """log, records, deletes, distinct_records per log (copies share ``seq``)."""
    return _union(
        [
            df.agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("value").isNull()).alias("deletes"),
                F.count_distinct("seq").alias("distinct_records"),
            ).select(F.lit(name).alias("log"), "records", "deletes", "distinct_records")
            for name, df in logs.items()
        ]
    )


def partition_load(logs: dict[str, DataFrame]) -> DataFrame:
    """log, source_partition, records, keys, value_bytes over stored rows."""
    return _union(
        [
            df.groupBy("source_partition")
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("key").alias("keys"),
                F.coalesce(F.sum(value_bytes(F.col("value"))), F.lit(0)).cast("bigint").alias("value_bytes"),
            )
            .select(F.lit(name).alias("log"), "source_partition", "records", "keys", "value_bytes")
            for name, df in logs.items()
        ]
    )


def hot_keys(logs: dict[str, DataFrame], threshold: float = 0.01) -> DataFrame:
    """log, key, records, share for keys holding at least ``threshold`` of a log.

    Copies count once and null keys are dropped.  At most ``1 / threshold``
    keys per log can qualify, so the result is small by construction.
    """
    frames = []
    for name, df in logs.items():
        keyed = df.where(F.col("key").isNotNull())
        total = keyed.agg(F.count_distinct("seq")).first()[0] or 0
        per_key = keyed.groupBy("key").agg(F.count_distinct("seq").alias("records"))
        frames.append(
            per_key.where(F.col("records") >= F.lit(threshold * total)).select(
                F.lit(name).alias("log"),
                "key",
                F.col("records").cast("bigint").alias("records"),
                (F.col("records") / F.lit(total)).cast("double").alias("share"),
            )
        )
    return _union(frames)


def timestamp_regressions(logs: dict[str, DataFrame], buckets: dict | None = None) -> DataFrame:
    """log, key, seq, ts, prior_max_ts for records older than an earlier record of their key.

    ``prior_max_ts`` is the largest ``ts`` among the key's records with a
    smaller ``seq``, so copies never see themselves.  ``buckets`` maps a log
    name to its seq bucket plan, for logs with hot keys.
    """
    frames = []
    for name, df in logs.items():
        b = (buckets or {}).get(name)
        with_prior = max_before(df.where(F.col("key").isNotNull()).select("key", "seq", "ts"), ["key"], "seq", "ts",
                                "prior_max_ts", b)
        found = with_prior.where(F.col("ts") < F.col("prior_max_ts")).dropDuplicates(["seq"])
        frames.append(found.select(F.lit(name).alias("log"), "key", "seq", "ts", "prior_max_ts"))
    return _union(frames)


def oversized_records(logs: dict[str, DataFrame], max_bytes: int = 1 << 20) -> DataFrame:
    """log, key, seq, value_bytes for records whose value exceeds ``max_bytes``."""
    return _union(
        [
            df.select("key", "seq", value_bytes(F.col("value")).alias("value_bytes"))
            .where(F.col("value_bytes") > max_bytes)
            .dropDuplicates(["seq"])
            .select(F.lit(name).alias("log"), "key", "seq", "value_bytes")
            for name, df in logs.items()
        ]
    )


def value_size_quantiles(logs: dict[str, DataFrame], accuracy: int = 100_000) -> DataFrame:
    """log, p50, p90, p99, max_bytes of value sizes over distinct non-null values.

    Quantiles use Spark's mergeable approximate percentile sketch; the
    relative rank error is ``1 / accuracy``.
    """
    frames = []
    for name, df in logs.items():
        sizes = df.where(F.col("value").isNotNull()).dropDuplicates(["seq"]).select(value_bytes(F.col("value")).alias("b"))
        q = sizes.agg(
            F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy).alias("q"), F.max("b").alias("max_bytes")
        )
        frames.append(
            q.select(
                F.lit(name).alias("log"),
                F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p90"),
                F.col("q")[2].cast("double").alias("p99"),
                F.col("max_bytes").cast("bigint").alias("max_bytes"),
            )
        )
    return _union(frames)


def quarantine_reason(log_name: str, df: DataFrame) -> Column:
    """Reason a record of log ``log_name`` cannot be applied, or null."""
    key_null = F.col("key").isNull()
    if log_name == "group_assignments":
        return F.when(key_null, F.lit("null_key")).when(F.col("value") == "", F.lit("empty"))
    if log_name == "user_lists":
        value_reason = J.id_list_reason(F.col("value"))
    else:
        value_reason = J.user_value_reason(F.col("value"))
    return F.when(key_null, F.lit("null_key")).otherwise(value_reason)


def with_reason(log_name: str, df: DataFrame) -> DataFrame:
    """``df`` with a ``reason`` column, parsed once.

    The reason comes out of a one-row generator, so a filter on it is not
    pushed below the parse and evaluated twice.
    """
    return df.select("*", F.inline(F.array(F.struct(quarantine_reason(log_name, df).alias("reason")))))


def validate_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, key, reason for every record a job cannot apply (copies once)."""
    return _union(
        [
            with_reason(name, df.select("seq", "key", "value"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["seq"])
            .select(F.lit(name).alias("log"), "seq", "key", "reason")
            for name, df in logs.items()
        ]
    )


def checked_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """All records of the logs, whole, with ``log`` and the ``reason`` a job cannot apply them (null when it can)."""
    columns = ["seq", "source_partition", "ts", "key", "value"]
    return _union(
        [with_reason(name, df.select(*columns)).select(F.lit(name).alias("log"), *columns, "reason") for name, df in logs.items()]
    )


def drop_redelivered(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, key, value, ts: one row per distinct record of each log."""
    return _union(
        [df.dropDuplicates(["seq"]).select(F.lit(name).alias("log"), "seq", "key", "value", "ts") for name, df in logs.items()]
    )


def export_lines(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, line: key TAB value, each null written as the text null."""
    return _union(
        [
            df.select(
                F.lit(name).alias("log"),
                "seq",
                F.concat(F.coalesce("key", F.lit("null")), F.lit("\t"), F.coalesce("value", F.lit("null"))).alias("line"),
            )
            for name, df in logs.items()
        ]
    )
