"""Structured Streaming jobs over a feed of keyed-log records.

A *feed* is a folder of Parquet files that arrive over time, each holding
records of one or more logs: ``log, seq, source_partition, ts, key, value``
(``batch_ts`` when the log was itself written by a stream).  Files arrive in
``seq`` order, so every micro-batch holds the next stretch of the input order
and the logs of one job are consumed together.

Each job decodes and validates in Spark expressions, keeps keyed state in
checkpointed ``transformWithState`` operators, and appends its output
-- deletes included, stamped with ``batch_ts``, the micro-batch start -- to a
Parquet log folder with exactly-once file-sink semantics.  Restarting a job
with the same checkpoint resumes after the last committed micro-batch; a new
checkpoint replays the feed from its first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold.functions.json_codec import MEMBERS_TYPE
from changefold.operators.audits import with_reason
from changefold.operators.records import decode_id_lists, decode_users
from changefold.sources.logs import value_bytes
from changefold.streaming import processors as P
from changefold.workspace import ship_package

FEED_SCHEMA = (
    "log string, seq bigint, source_partition int, ts timestamp, key string, value string, batch_ts timestamp"
)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def enable_keyed_state(spark: SparkSession) -> None:
    """Keyed-state operators need the RocksDB state store and this package on the workers."""
    ship_package(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def feed(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream, ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def append_log(df: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream's rows, stamped with the micro-batch start, to a log folder."""
    writer = (
        df.withColumn("batch_ts", F.current_timestamp())
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")
    return writer.start()


def _lists(src: DataFrame) -> DataFrame:
    """Applicable list records: key, seq, pos, ts, is_delete, ids."""
    df = src.where((F.col("log") == "user_lists") & F.col("key").isNotNull()).select("key", "seq", "ts", "value")
    df = decode_id_lists(df).where(F.col("reason").isNull())
    return df.select("key", "seq", F.lit(0).alias("pos"), "ts", "is_delete", "ids")


def _users(src: DataFrame, log: str = "user_records") -> DataFrame:
    """Applicable user records: key, seq, pos, ts, is_delete, user_id, name, group_id."""
    df = src.where((F.col("log") == log) & F.col("key").isNotNull()).select("key", "seq", "ts", "value")
    df = decode_users(df).where(F.col("reason").isNull())
    return df.select(
        "key",
        "seq",
        F.lit(0).alias("pos"),
        "ts",
        "is_delete",
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("name"),
        F.col("user.group").alias("group_id"),
    )


def _by(df: DataFrame, key: str, processor, schema: str) -> DataFrame:
    return df.groupBy(key).transformWithState(processor, schema, "Append", "None")


def flat_map_rows(src: DataFrame) -> DataFrame:
    """Retracting flat-map of the list records of a feed."""
    return _by(_lists(src), "key", P.RetractingFlatMap(), P.FLAT_OUT)


def _join_input(src: DataFrame, assignments: DataFrame) -> DataFrame:
    users = _users(src).select(
        "key", "seq", "pos", "ts", F.lit("u").alias("side"), F.lit(None).cast("string").alias("group_id"),
        "user_id", "name", "is_delete",
    )
    a = assignments.select(
        "key", "seq", "pos", "ts", F.lit("a").alias("side"), "group_id",
        F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("name"), "is_delete",
    )
    return users.unionByName(a)


def _written_lists(stretches: DataFrame) -> DataFrame:
    """The member lists that :class:`~changefold.streaming.processors.MemberLists` describes, one row each.

    Output: group_id, seq, pos, ts, value (JSON list, null when empty) and
    member_keys (JSON list of the members' keys, same order).
    """
    number = F.col("change.list")
    live = F.filter("members", lambda m: (m["first"] <= number) & (m["last"] >= number))
    lists = stretches.select("group_id", "members", F.explode("changes").alias("change"))
    lists = lists.select("group_id", "change.seq", "change.pos", "change.ts", live.alias("live"))
    some = F.size("live") > 0
    return lists.select(
        "group_id", "seq", "pos", "ts",
        F.when(some, F.concat(F.lit("["), F.array_join("live.json", ","), F.lit("]"))).alias("value"),
        F.when(some, F.to_json("live.member_key")).alias("member_keys"),
    )


def group_lists(src: DataFrame, last_only: bool = False) -> DataFrame:
    """The user-groups job as one streaming plan: each group's member list after each change.

    With ``last_only``, after the last change of each micro-batch only.
    """
    flat = flat_map_rows(src)
    assignments = flat.select(
        F.col("user_id").alias("key"), "seq", "pos", "ts", "group_id", F.col("group_id").isNull().alias("is_delete")
    )
    changes = _by(_join_input(src, assignments), "key", P.JoinAndRekey(), P.CHANGE_OUT)
    return _written_lists(_by(changes, "group_id", P.MemberLists(last_only), P.LIST_OUT))


def user_groups(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Run the flagship: group changes as JSON lists (null = group deleted) appended to ``out_dir``."""
    enable_keyed_state(spark)
    lists = group_lists(feed(spark, feed_dir, files_per_batch))
    return append_log(lists, out_dir, checkpoint, once)


def quarantine(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
               logs: tuple[str, ...], files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Append invalid records of ``logs`` with a reason, each record once, to ``out_dir``."""
    src = feed(spark, feed_dir, files_per_batch)
    parts = []
    for name in logs:
        df = src.where(F.col("log") == name)
        parts.append(with_reason(name, df).select("log", "seq", "key", "reason"))
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    bad = bad.where(F.col("reason").isNotNull()).dropDuplicates(["log", "seq"])
    return append_log(bad, out_dir, checkpoint, once)


def pass_valid(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
               logs: tuple[str, ...], files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Forward the valid records of ``logs`` unchanged (deletes included) to ``out_dir``."""
    src = feed(spark, feed_dir, files_per_batch)
    parts = []
    for name in logs:
        df = src.where(F.col("log") == name)
        parts.append(with_reason(name, df).where(F.col("reason").isNull()).drop("reason", "batch_ts"))
    good = parts[0]
    for p in parts[1:]:
        good = good.unionByName(p)
    return append_log(good, out_dir, checkpoint, once)


def flat_map(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
             files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    enable_keyed_state(spark)
    return append_log(flat_map_rows(feed(spark, feed_dir, files_per_batch)), out_dir, checkpoint, once)


def table_join(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
               files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Join changes of users with the user-to-group mapping log."""
    enable_keyed_state(spark)
    src = feed(spark, feed_dir, files_per_batch)
    a = src.where((F.col("log") == "group_assignments") & F.col("key").isNotNull()).select(
        "key", "seq", F.lit(0).alias("pos"), "ts", F.col("value").alias("group_id"),
        F.col("value").isNull().alias("is_delete"),
    )
    joined = _by(_join_input(src, a), "key", P.JoinAndRekey(rekey=False), P.JOIN_OUT)
    return append_log(joined, out_dir, checkpoint, once)


def member_lists(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Per-group member lists of a user log that carries groups (grouped_users)."""
    enable_keyed_state(spark)
    users = _users(feed(spark, feed_dir, files_per_batch), "grouped_users")
    changes = _by(users, "key", P.Rekey(), P.CHANGE_OUT)
    lists = _written_lists(_by(changes, "group_id", P.MemberLists(), P.LIST_OUT))
    out = lists.select("group_id", "seq", "pos", "ts", F.from_json("value", MEMBERS_TYPE).alias("members"))
    return append_log(out, out_dir, checkpoint, once)


def association_memberships(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Association mode: membership changes of (group, user) pairs joined with users."""
    enable_keyed_state(spark)
    src = feed(spark, feed_dir, files_per_batch)
    assoc = _by(_lists(src), "key", P.AssociationFlatMap(), P.ASSOC_OUT)
    a = assoc.select(
        F.col("user_id").alias("key"), "seq", F.lit(0).alias("pos"), "ts", F.lit("a").alias("side"), "group_id",
        "present", F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("name"),
        F.lit(False).alias("is_delete"),
    )
    u = _users(src).select(
        "key", "seq", "pos", "ts", F.lit("u").alias("side"), F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("boolean").alias("present"), "user_id", "name", "is_delete",
    )
    out = _by(u.unionByName(a), "key", P.ForeignKeyJoin(), P.MEMBERSHIP_OUT)
    return append_log(out, out_dir, checkpoint, once)


def record_counts(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Per micro-batch and log: records, deletes and first deliveries, appended as deltas.

    Each micro-batch writes a folder of its own in ``out_dir`` and overwrites it when repeated after a failure.
    """
    enable_keyed_state(spark)
    src = feed(spark, feed_dir, files_per_batch)
    every = src.select("log", F.lit(1).alias("records"), F.col("value").isNull().cast("int").alias("deletes"), F.lit(0).alias("firsts"))
    first = src.select("log", "seq").dropDuplicates(["log", "seq"])
    first = first.select("log", F.lit(0).alias("records"), F.lit(0).alias("deletes"), F.lit(1).alias("firsts"))
    rows = every.unionByName(first).withColumn("batch_ts", F.current_timestamp())

    def append(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("log", "batch_ts").agg(
            F.sum("records").alias("records"), F.sum("deletes").alias("deletes"), F.sum("firsts").alias("distinct_records")
        )
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")).start()


def oversized_alerts(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, max_bytes: int = 1 << 20,
                     log: str = "published_groups", files_per_batch: int | None = None,
                     once: bool = True) -> StreamingQuery:
    """Alert once per record whose value exceeds ``max_bytes``."""
    src = feed(spark, feed_dir, files_per_batch)
    big = (
        src.where(F.col("log") == log)
        .select("key", "seq", value_bytes(F.col("value")).alias("value_bytes"))
        .where(F.col("value_bytes") > max_bytes)
        .dropDuplicates(["seq"])
    )
    return append_log(big, out_dir, checkpoint, once)
