"""Reports built on the user-groups job: sizes, differences, losses and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions import json_codec as J
from changefold.operators.flatmap import list_transitions
from changefold.operators.ordering import SeqBuckets
from changefold.operators.records import decode_group_lists, valid_lists


def group_sizes(groups: DataFrame) -> DataFrame:
    """group_id, members: member rows per group of a snapshot."""
    return groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("members"))


def largest_groups(groups: DataFrame, k: int = 10) -> DataFrame:
    """group_id, members, rank for groups ranked at most ``k`` by member count.

    rank = 1 + the number of groups with more members, so ties at the
    boundary are all kept.  Ranks come from the histogram of sizes (at most
    one row per distinct size), not from a window over every group.
    """
    sizes = group_sizes(groups)
    hist = sizes.groupBy("members").agg(F.count(F.lit(1)).alias("_groups"))
    w = Window.orderBy(F.col("members").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("members", (F.coalesce(F.sum("_groups").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    top = ranks.where(F.col("rank") <= k)
    # At most k distinct sizes can rank within the top k, so this side is small.
    return sizes.join(F.broadcast(top), "members", "inner").select("group_id", "members", "rank")


def membership_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """group_id, user_key, change ('joined' or 'left') between two snapshots."""
    b = before.select("group_id", "user_key").distinct().withColumn("_b", F.lit(True))
    a = after.select("group_id", "user_key").distinct().withColumn("_a", F.lit(True))
    j = b.join(a, ["group_id", "user_key"], "full_outer")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "group_id", "user_key", F.when(F.col("_a").isNull(), F.lit("left")).otherwise(F.lit("joined")).alias("change")
    )


def multi_group_users(assoc: DataFrame, groups: DataFrame) -> DataFrame:
    """user_key, groups, last_write_group for users in several association-mode groups."""
    many = assoc.groupBy("user_key").agg(F.count_distinct("group_id").alias("groups")).where(F.col("groups") > 1)
    last = groups.select("user_key", F.col("group_id").alias("last_write_group"))
    return many.join(last, "user_key", "left").select(
        "user_key", F.col("groups").cast("bigint").alias("groups"), "last_write_group"
    )


def lost_members(assoc: DataFrame, groups: DataFrame) -> DataFrame:
    """group_id, user_key, current_group for association members missing under last write."""
    lost = assoc.select("group_id", "user_key").join(groups.select("group_id", "user_key"), ["group_id", "user_key"], "left_anti")
    current = groups.select("user_key", F.col("group_id").alias("current_group"))
    return lost.join(current, "user_key", "left").select("group_id", "user_key", "current_group")


def ungrouped_users(users: DataFrame, assignment: DataFrame) -> DataFrame:
    """user_key, user_id, name of live users holding no group."""
    free = users.join(assignment.select(F.col("user_id").alias("key")), "key", "left_anti")
    return free.select(F.col("key").alias("user_key"), F.col("user.id").alias("user_id"), F.col("user.name").alias("name"))


def unknown_members(assignment: DataFrame, users: DataFrame) -> DataFrame:
    """user_id, group_id of assigned ids with no live user record."""
    return assignment.join(users.select(F.col("key").alias("user_id")), "user_id", "left_anti").select(
        "user_id", "group_id"
    )


def published_table(published_log: DataFrame) -> DataFrame:
    """key, value, seq, batch_ts: a stream-written log's current table.

    Latest record per key by (batch_ts, seq) -- batch first, because a later
    micro-batch can carry a smaller seq when a source lags -- deletes applied.
    """
    latest = published_log.groupBy("key").agg(
        F.max_by(F.struct("value", "seq", "batch_ts"), F.struct("batch_ts", "seq")).alias("_l")
    )
    return latest.where(F.col("_l.value").isNotNull()).select(
        "key", F.col("_l.value").alias("value"), F.col("_l.seq").alias("seq"), F.col("_l.batch_ts").alias("batch_ts")
    )


def reconcile(groups: DataFrame, published_log: DataFrame) -> DataFrame:
    """group_id, user_id, status, expected_name, actual_name where the two sides disagree."""
    current = decode_group_lists(published_table(published_log))
    actual = current.select(F.col("key").alias("group_id"), F.explode("members").alias("m")).select(
        "group_id", F.col("m.id").alias("user_id"), F.col("m.name").alias("name")
    )
    expected = groups.select("group_id", "user_id", "name")

    def names(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("group_id", "user_id").agg(
            F.array_sort(F.collect_set(F.struct("name"))).alias(f"_{side}_set"),
            F.min("name").alias(f"{side}_name"),
        )

    # Ids may be null on either side, and a null id is the same member on both.
    here, there = names(expected, "expected").alias("e"), names(actual, "actual").alias("a")
    same = F.col("e.group_id").eqNullSafe(F.col("a.group_id")) & F.col("e.user_id").eqNullSafe(F.col("a.user_id"))
    j = here.join(there, same, "full_outer").select(
        *(F.coalesce(f"e.{c}", f"a.{c}").alias(c) for c in ("group_id", "user_id")),
        "_expected_set", "_actual_set", "expected_name", "actual_name",
    )
    status = (
        F.when(F.col("_actual_set").isNull(), F.lit("missing"))
        .when(F.col("_expected_set").isNull(), F.lit("extra"))
        .when(F.col("_actual_set") != F.col("_expected_set"), F.lit("differs"))
    )
    return j.select("group_id", "user_id", status.alias("status"), "expected_name", "actual_name").where(
        F.col("status").isNotNull()
    )


def group_changes_to_publish(encoded: DataFrame, published_log: DataFrame) -> DataFrame:
    """group_id, change, value: upserts and deletes that bring the published log up to date.

    ``encoded``: group_id, value (compact JSON) of the current groups.
    Published lists are compared member by member after decoding, so
    formatting differences alone never cause a change.
    """
    pub = decode_group_lists(published_table(published_log)).select(
        F.col("key").alias("group_id"), F.col("members").alias("_pub")
    )
    new = encoded.select("group_id", "value", F.from_json("value", J.MEMBERS_TYPE).alias("_new"))
    j = new.join(pub, "group_id", "full_outer")
    change = (
        F.when(F.col("value").isNull(), F.lit("delete"))
        .when(F.col("_pub").isNull(), F.lit("upsert"))
        .when(~F.col("_pub").eqNullSafe(F.col("_new")), F.lit("upsert"))
    )
    return j.select("group_id", change.alias("change"), "value").where(F.col("change").isNotNull())


def daily_churn(lists_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """group_id, day, records, added, removed per group and UTC day of ``ts``."""
    t = list_transitions(valid_lists(lists_log), buckets)
    empty = F.array().cast("array<string>")
    stored = F.array_distinct(F.coalesce(F.col("stored"), empty))
    new = F.array_distinct(F.coalesce(F.col("new"), empty))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return (
        t.select(
            F.col("key").alias("group_id"),
            day.alias("day"),
            F.size(F.array_except(new, stored)).alias("a"),
            F.size(F.array_except(stored, new)).alias("r"),
        )
        .groupBy("group_id", "day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.sum("a").cast("bigint").alias("added"),
            F.sum("r").cast("bigint").alias("removed"),
        )
    )


def ordering_hazards(lists_log: DataFrame) -> DataFrame:
    """user_id, groups, partitions for ids listed by more than one group key."""
    lists = valid_lists(lists_log).where(F.col("ids").isNotNull())
    listed = lists.select("key", "source_partition", F.explode("ids").alias("user_id")).where(
        F.col("user_id").isNotNull()
    )
    return (
        listed.groupBy("user_id")
        .agg(F.count_distinct("key").alias("groups"), F.count_distinct("source_partition").alias("partitions"))
        .where(F.col("groups") > 1)
        .select("user_id", F.col("groups").cast("bigint"), F.col("partitions").cast("bigint"))
    )


def partition_order_assignment(flat: DataFrame) -> DataFrame:
    """Current assignment when list records are applied partition by partition.

    The flat-map depends only on each group's own records, which all sit in
    one source partition, so only the order across groups changes: a user's
    latest record is taken by (source_partition, seq, pos) instead of (seq, pos).
    """
    latest = flat.groupBy("user_id").agg(
        F.max_by(F.struct("group_id"), F.struct("source_partition", "seq", "pos")).alias("_l")
    )
    return latest.where(F.col("_l.group_id").isNotNull()).select("user_id", F.col("_l.group_id").alias("group_id"))


def divergence(in_seq: DataFrame, in_partition: DataFrame) -> DataFrame:
    """group_id, user_key, in_seq_order, in_partition_order for pairs in exactly one result."""
    a = in_seq.select("group_id", "user_key").distinct().withColumn("in_seq_order", F.lit(True))
    b = in_partition.select("group_id", "user_key").distinct().withColumn("in_partition_order", F.lit(True))
    j = a.join(b, ["group_id", "user_key"], "full_outer")
    return j.where(F.col("in_seq_order").isNull() | F.col("in_partition_order").isNull()).select(
        "group_id",
        "user_key",
        F.coalesce("in_seq_order", F.lit(False)).alias("in_seq_order"),
        F.coalesce("in_partition_order", F.lit(False)).alias("in_partition_order"),
    )

