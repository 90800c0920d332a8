"""Group changes as single member changes, with a full list now and then.

A log of whole lists grows with the square of a group's size.  Here each change
is one row, and a full list follows after about as many changes as the group
has members, so both outputs grow with the number of changes.  A reader starts
from a group's newest full list and applies the changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.aggregates import live_member_counts
from changefold.operators.ordering import SeqBuckets, next_row, number_within, running_sum

# A small group gets a full list after this many changes, not sooner.
LEAST_CHANGES = 100

_ORDER = ["seq", "pos"]
# Changes add up to one list in integers, which give the same sum in any grouping.
_LIST_BITS = 32


def member_changes(changes: DataFrame) -> DataFrame:
    """group_id, seq, pos, change, user_key, user_id, name from the rows of ``rekey_by_group``.

    ``upsert``: take the user out of the list if present and put them last.
    ``delete``: take them out; ``user_id`` and ``name`` are null.
    """
    is_add = F.col("kind") == "add"
    return changes.select(
        "group_id",
        *_ORDER,
        F.when(is_add, "upsert").otherwise("delete").alias("change"),
        F.col("member_key").alias("user_key"),
        F.when(is_add, F.col("user_id")).alias("user_id"),
        F.when(is_add, F.col("name")).alias("name"),
    )


def full_lists(changes: DataFrame, buckets: SeqBuckets | None = None, least_changes: int = LEAST_CHANGES) -> DataFrame:
    """Full lists at some changes of each group, its last one included, as one row per member.

    ``as_of_seq`` and ``as_of_pos`` name the change after which the list holds;
    ``seq`` and ``pos``, the member's own latest change, order it.  Empty lists have no rows.
    """
    df = live_member_counts(changes, buckets)
    share = F.floor(F.lit(1 << _LIST_BITS) / F.greatest("live", F.lit(least_changes)))
    df = running_sum(df, ["group_id"], _ORDER, share, "_sum", buckets)
    df = df.withColumn("_list", F.shiftright("_sum", _LIST_BITS)).drop("_sum", "live")
    ends = df.groupBy("group_id", "_list").agg(F.max(F.struct(*_ORDER)).alias("_end"))
    last = ends.groupBy("group_id").agg(F.max("_list").alias("_last"))
    # A member is on every list from their own change until their next one in the group.
    df = next_row(df, ["group_id", "member_key"], _ORDER, ["_list"], "_next", buckets)
    df = df.where("kind = 'add'").join(last, "group_id").withColumn("_to", F.coalesce(F.col("_next._list") - 1, "_last"))
    listed = df.where("_list <= _to").withColumn("_list", F.explode(F.sequence("_list", "_to")))
    return listed.join(ends, ["group_id", "_list"]).select(
        "group_id",
        F.col("_end.seq").alias("as_of_seq"),
        F.col("_end.pos").alias("as_of_pos"),
        F.col("member_key").alias("user_key"),
        "user_id",
        "name",
        *_ORDER,
    )


def groups_at(
    changes: DataFrame, lists: DataFrame, seq: int | None = None, buckets: SeqBuckets | None = None
) -> DataFrame:
    """group_id, position, user_key, user_id, name after all changes, or after those up to ``seq``.

    ``changes`` and ``lists`` are logs of :func:`member_changes` and :func:`full_lists`;
    rows that were appended twice count once.
    """
    if seq is not None:
        changes, lists = changes.where(F.col("seq") <= seq), lists.where(F.col("as_of_seq") <= seq)
    as_of = F.struct(F.col("as_of_seq").alias("seq"), F.col("as_of_pos").alias("pos"))
    starts = lists.groupBy("group_id").agg(F.max(as_of).alias("_start"))
    listed = lists.join(starts, "group_id").where(as_of == F.col("_start")).withColumn("change", F.lit("upsert"))
    later = changes.join(starts, "group_id", "left").where(F.col("_start").isNull() | (F.struct(*_ORDER) > F.col("_start")))
    rows = listed.select(*changes.columns).unionByName(later.select(*changes.columns))
    latest = rows.groupBy("group_id", "user_key").agg(
        F.max_by(F.struct("change", "user_id", "name", *_ORDER), F.struct(*_ORDER)).alias("_l")
    )
    members = latest.select("group_id", "user_key", "_l.*").where("change = 'upsert'")
    numbered = number_within(members, ["group_id"], _ORDER, "position", buckets)
    return numbered.select("group_id", "position", "user_key", "user_id", "name")
