"""Who is in which group, from the retracting flat-map's records.

Under last-write semantics a user's group is the latest record the
retracting flat-map emitted for them: a list assigns each listed id to its
group, and a list that drops an id -- or a group delete -- unassigns it,
whatever group it holds by then.  That makes it possible to lose a member to
ordering: after ``g1=[u]``, ``g2=[u]``, ``g1=[]`` user ``u`` is in no group.
Association mode keys memberships by (group, user) instead and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.ordering import SeqBuckets, next_row, previous_row
from changefold.operators.tables import latest_by_key


def current_assignment(flat_rows: DataFrame) -> DataFrame:
    """user_id, group_id, seq, pos of each user's latest flat-map record, if it assigns.

    An aggregate per user (partial ``max_by`` map-side), so a user listed by
    many records costs one partial row per input partition.
    """
    latest = flat_rows.groupBy("user_id").agg(
        F.max_by(F.struct("group_id", "seq", "pos"), F.struct("seq", "pos")).alias("_last")
    )
    return latest.where(F.col("_last.group_id").isNotNull()).select(
        "user_id",
        F.col("_last.group_id").alias("group_id"),
        F.col("_last.seq").alias("seq"),
        F.col("_last.pos").alias("pos"),
    )


def membership_intervals(flat_rows: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """user_id, group_id, from_seq, to_seq: stretches during which a user held one group.

    A stretch begins with the record that puts the user in a group they were
    not in, and ends with the record that unassigns them or moves them
    (``to_seq`` null while open).  Re-listing in the same group continues it.
    """
    df = previous_row(flat_rows, ["user_id"], ["seq", "pos"], ["group_id"], "_prev", buckets)
    changed = df.where(~F.col("_prev.group_id").eqNullSafe(F.col("group_id")))
    changed = next_row(changed, ["user_id"], ["seq", "pos"], ["seq"], "_next", buckets)
    return changed.where(F.col("group_id").isNotNull()).select(
        "user_id", "group_id", F.col("seq").alias("from_seq"), F.col("_next.seq").alias("to_seq")
    )


def latest_lists(valid_lists: DataFrame) -> DataFrame:
    """key, seq, ids of each group's latest applied list record (ids null = deleted)."""
    return latest_by_key(valid_lists, ["ids"])


def association_members(valid_lists: DataFrame) -> DataFrame:
    """group_id, user_id: distinct non-null ids on each group's latest applied list."""
    latest = latest_lists(valid_lists).where(F.col("ids").isNotNull())
    return latest.select(F.col("key").alias("group_id"), F.explode(F.array_distinct("ids")).alias("user_id")).where(
        F.col("user_id").isNotNull()
    )
