"""The user-groups job: membership lists and user records -> full member lists per group.

Two input logs:

* ``user_lists`` -- group id -> JSON array with the group's full list of user ids;
* ``user_records`` -- user id -> JSON object {id, name, group} (group ignored).

Forms of the job:

* :func:`snapshot` -- who is in each group now (last-write membership);
* :func:`association` -- memberships keyed by (group, user): no member lost;
* :func:`changelog` -- every update of every group's list, as a continuous job
  emits them, with a delete when a group empties;
* :func:`per_commit` -- the changelog coalesced to the last update of each
  group per commit interval.

Last-write mode: a user's group is the latest record the retracting flat-map
emitted for them; members are ordered by the later of their latest user
record and the latest list record assigning them (then by place in list).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import json_codec as J
from changefold.operators.aggregates import rekey_by_group, retracting_aggregate
from changefold.operators.flatmap import list_transitions, retracting_flat_map
from changefold.operators.joins import table_join_changelog
from changefold.operators.membership import association_members, current_assignment
from changefold.operators.ordering import SeqBuckets, hot_keys_apart, number_within
from changefold.operators.records import valid_lists, valid_users
from changefold.operators.tables import live_users
from changefold.workspace import cut_lineage

SNAPSHOT_COLUMNS = ["group_id", "position", "user_key", "user_id", "name"]
ASSOCIATION_COLUMNS = ["group_id", "user_key", "user_id", "name"]


def transitions(lists_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """The applicable records of a list log, each with the list its group had stored before."""
    return hot_keys_apart([(lists_log, "key")], lambda log, b: list_transitions(valid_lists(log), b), buckets)


def flat_rows(lists_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Retracting flat-map records (user_id, group_id, seq, pos, ts) of a list log."""
    return retracting_flat_map(transitions(lists_log, buckets))


def by_user(
    lists_log: DataFrame, users_log: DataFrame, step: Callable[..., DataFrame], buckets: SeqBuckets | None = None
) -> DataFrame:
    """``step(flat, users_log, buckets)`` over the flat-map of a list log and a user log, with hot users apart."""
    flat = flat_rows(lists_log, buckets)
    if buckets is not None:
        flat = cut_lineage(flat, "flat_rows")
    return hot_keys_apart([(flat, "user_id"), (users_log, "key")], step, buckets)


def assigned_members(assignment: DataFrame, users: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Join current assignments with live users and number members per group.

    ``assignment``: user_id, group_id, seq, pos.  ``users``: key, seq, user.
    Both come out of aggregations keyed by the user, so the join reuses their
    partitioning instead of shuffling again.
    """
    a = assignment.alias("a")
    u = users.alias("u")
    j = a.join(u, F.col("a.user_id") == F.col("u.key"), "inner")
    list_later = F.col("a.seq") >= F.col("u.seq")
    j = j.select(
        F.col("a.group_id").alias("group_id"),
        F.col("u.key").alias("user_key"),
        F.col("u.user.id").alias("user_id"),
        F.col("u.user.name").alias("name"),
        F.greatest(F.col("a.seq"), F.col("u.seq")).alias("_order_seq"),
        F.when(list_later, F.col("a.pos")).otherwise(F.lit(0)).alias("_order_pos"),
    )
    if buckets is not None:
        j = cut_lineage(j, "assigned_members")
    order = ["_order_seq", "_order_pos"]
    j = hot_keys_apart([(j, "group_id")], lambda df, b: number_within(df, ["group_id"], order, "position", b), buckets)
    return j.select(*SNAPSHOT_COLUMNS)


def snapshot(lists_log: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Current groups: group_id, position, user_key, user_id, name."""
    return snapshot_with(lists_log, live_users(valid_users(users_log)), buckets)


def snapshot_with(lists_log: DataFrame, users: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """:func:`snapshot` with the current users table."""
    return assigned_members(current_assignment(flat_rows(lists_log, buckets)), users, buckets)


def association(lists_log: DataFrame, users_log: DataFrame) -> DataFrame:
    """Association-mode groups: group_id, user_key, user_id, name (no order)."""
    return association_with(lists_log, live_users(valid_users(users_log)))


def association_with(lists_log: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`association` with the current users table."""
    pairs = association_members(valid_lists(lists_log)).alias("p")
    return pairs.join(users.alias("u"), F.col("p.user_id") == F.col("u.key"), "inner").select(
        F.col("p.group_id").alias("group_id"),
        F.col("u.key").alias("user_key"),
        F.col("u.user.id").alias("user_id"),
        F.col("u.user.name").alias("name"),
    )


def join_flat_rows(flat: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Change log of users joined with the groups the flat-map assigns them.

    Output: user_key, seq, pos, ts, is_delete, user_id, name, group_id.
    """
    mapping = flat.select(F.col("user_id").alias("key"), "seq", "pos", "ts", "group_id")
    users = valid_users(users_log).select("key", "seq", F.lit(0).alias("pos"), "ts", "user")
    return table_join_changelog(users, mapping, buckets)


def joined_changes(lists_log: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """:func:`join_flat_rows` over the flat-map of a list log."""
    return by_user(lists_log, users_log, join_flat_rows, buckets)


def rekey_joined(joined: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Rows of :func:`rekey_by_group` over a joined change log, with ``ts`` and, when present, ``batch``."""
    records = joined.select(
        *[c for c in ("batch",) if c in joined.columns],
        F.col("user_key").alias("key"),
        "seq",
        "pos",
        "ts",
        F.when(
            ~F.col("is_delete"),
            F.struct(F.col("user_id").alias("id"), F.col("name").alias("name"), F.col("group_id").alias("group")),
        ).alias("user"),
    )
    return rekey_by_group(records, buckets)


def group_changes(lists_log: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Group retractions and adds of the joined change log, with ``ts``."""
    return by_user(lists_log, users_log, lambda flat, users, b: rekey_joined(join_flat_rows(flat, users, b), b), buckets)


def lists_log(changes: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Each group update as JSON: group_id, seq, pos, ts, value (null = group deleted)."""
    lists = hot_keys_apart([(changes, "group_id")], retracting_aggregate, buckets)
    return lists.select("group_id", "seq", "pos", "ts", J.encode_members(F.col("members")).alias("value"))


def changelog(lists_log_: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Every group update: group_id, seq, pos, ts, value (JSON list; null = group deleted)."""
    return lists_log(group_changes(lists_log_, users_log, buckets), buckets)


def commit_second() -> Column:
    """The one-second commit interval of a change, by the timestamp of the record that caused it."""
    return F.date_trunc("second", F.col("ts"))


def per_commit(changes: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Last group update per group and commit interval: group_id, window_start, seq, pos, value.

    ``changes``: rows of :func:`group_changes`.  A delete that ends an interval
    is kept.  Only the lists returned are built.
    """
    lists = hot_keys_apart(
        [(changes, "group_id")], lambda df, b: retracting_aggregate(df, b, per=commit_second()), buckets
    )
    return lists.select(
        "group_id", commit_second().alias("window_start"), "seq", "pos", J.encode_members(F.col("members")).alias("value")
    )


def encode_groups(groups: DataFrame) -> DataFrame:
    """group_id, value: each group's members as compact JSON, in position order."""
    entry = F.struct(
        F.col("position"),
        F.struct(F.col("user_id").alias("id"), F.col("name").alias("name"), F.col("group_id").alias("group")).alias("m"),
    )
    lists = groups.groupBy("group_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return lists.select("group_id", J.encode_members(F.transform("_e", lambda e: e.getField("m"))).alias("value"))


def encoded_sizes(groups: DataFrame) -> DataFrame:
    """group_id, members, value_bytes of each group's encoded list, without building it.

    The compact JSON of a list is '[' + entries joined by ',' + ']', so its
    length is the sum of the entries' lengths plus separators: an aggregate
    that Spark combines map-side, however large a group grows.
    """
    entry = J.encode_members(
        F.array(F.struct(F.col("user_id").alias("id"), F.col("name").alias("name"), F.col("group_id").alias("group")))
    )
    sized = groups.select("group_id", (F.octet_length(entry) - 2).alias("_b"))
    return sized.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members"),
        (F.sum("_b") + F.count(F.lit(1)) - 1 + 2).cast("bigint").alias("value_bytes"),
    )
