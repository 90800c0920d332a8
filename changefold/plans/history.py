"""Who was in which group and when, what took a member away, and what a load would change.

These follow the last-write rules of :mod:`changefold.plans.user_groups`: a
user is in the group of the latest list record that lists or drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.flatmap import association_flat_map, list_transitions, retracting_flat_map
from changefold.operators.membership import current_assignment, latest_lists
from changefold.operators.ordering import SeqBuckets, hot_keys_apart, last_before, next_row, previous_row
from changefold.operators.records import valid_lists, valid_users
from changefold.operators.tables import live_users
from changefold.plans.user_groups import by_user, flat_rows, join_flat_rows, transitions
from changefold.workspace import cut_lineage

HISTORY_COLUMNS = ["user_key", "from_seq", "to_seq", "group_id", "user_id", "name"]


def membership_history(lists_log: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """user_key, from_seq, to_seq, group_id, user_id, name: each stretch over which a membership stays the same.

    ``to_seq`` is the record that ended the stretch, null while it lasts.  A
    record that repeats a listing or a value continues it.
    """
    return by_user(lists_log, users_log, _user_stretches, buckets)


def _user_stretches(flat: DataFrame, users_log: DataFrame, buckets: SeqBuckets | None) -> DataFrame:
    key, order = ["user_key"], ["seq", "pos"]
    changes = join_flat_rows(flat, users_log, buckets)
    member = F.when(~F.col("is_delete"), F.struct("group_id", "user_id", "name"))
    states = changes.select("user_key", "seq", "pos", member.alias("member"))
    # One record can touch a user several times; what holds after it counts.
    states = next_row(states, key, order, ["seq"], "_later", buckets)
    states = states.where(F.col("_later").isNull() | (F.col("_later.seq") != F.col("seq"))).drop("_later")
    states = previous_row(states, key, order, ["member"], "_before", buckets)
    states = states.where(~F.col("member").eqNullSafe(F.col("_before.member"))).drop("_before")
    states = next_row(states, key, order, ["seq"], "_end", buckets)
    return states.where(F.col("member").isNotNull()).select(
        "user_key", F.col("seq").alias("from_seq"), F.col("_end.seq").alias("to_seq"), "member.*"
    )


def members_at(history: DataFrame, seq: int) -> DataFrame:
    """group_id, user_key, user_id, name of the members after record ``seq``."""
    ended = F.col("to_seq").isNull() | (F.col("to_seq") > seq)
    return history.where((F.col("from_seq") <= seq) & ended).select("group_id", "user_key", "user_id", "name")


def lost_member_causes(lost: DataFrame, lists_log: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """group_id, user_key, lost_seq, by_group, cause, same_partition for each row of ``lost``.

    ``lost``: group_id, user_key of users on a group's latest list who are not in
    the group.  The culprit is the first record after that list that lists the
    user ('moved') or drops them ('removed').  ``same_partition`` says whether the
    log guarantees the order of the two.

    Lists and lost memberships lie in one sequence per user, so each loss looks
    up the next record there, and a user with many records is split like any hot key.
    """
    lists = valid_lists(lists_log)
    events = association_flat_map(transitions(lists_log, buckets), carry=["source_partition"])
    # Most users lose nothing, so their records are left out before they are sorted.
    events = events.join(lost.select(F.col("user_key").alias("user_id")).distinct(), "user_id", "left_semi")
    record = F.struct("seq", "group_id", "present", "source_partition")
    latest = lists.groupBy("key").agg(F.max_by(F.struct("seq", "source_partition"), "seq").alias("_l"))
    listings = lost.join(latest, lost["group_id"] == latest["key"]).select(
        F.col("user_key").alias("user_id"), F.col("_l.seq").alias("seq"), "group_id", F.col("_l.source_partition").alias("source_partition")
    )
    # A listing stands behind the records of its own seq, so it sees later ones only.
    both = events.select("user_id", "seq", F.lit(0).alias("listing"), "group_id", "source_partition", record.alias("record")).unionByName(
        listings.withColumn("listing", F.lit(1)), allowMissingColumns=True
    )
    if buckets is not None:
        both = cut_lineage(both, "listings_and_records")

    def with_culprit(df: DataFrame, b: SeqBuckets | None) -> DataFrame:
        return last_before(df, ["user_id"], ["seq", "listing"], {"culprit": F.col("record")}, b, reverse=True)

    both = hot_keys_apart([(both, "user_id")], with_culprit, buckets)
    return both.where("listing = 1").select(
        "group_id",
        F.col("user_id").alias("user_key"),
        F.col("culprit.seq").alias("lost_seq"),
        F.col("culprit.group_id").alias("by_group"),
        F.when(F.col("culprit.present"), F.lit("moved")).otherwise(F.lit("removed")).alias("cause"),
        (F.col("culprit.source_partition") == F.col("source_partition")).alias("same_partition"),
    )


def load_preview(
    lists_log: DataFrame, users_log: DataFrame, new_lists: DataFrame, new_users: DataFrame, buckets: SeqBuckets | None = None
) -> DataFrame:
    """group_id, user_key, change ('joined' or 'left'): what appending the new records would do to the groups.

    ``new_lists`` and ``new_users`` are log records (key, seq, value) that come after
    all of the logs.  Only users whom they can affect are looked at: those whom a
    new list adds or drops, and those with a new user record.
    """
    def as_log(records: DataFrame) -> DataFrame:
        return records.select("key", "seq", "value", F.lit(None).cast("timestamp").alias("ts"))

    added = valid_lists(as_log(new_lists)).select("key", "seq", "ts", "ids")
    known = valid_lists(lists_log.join(added.select("key").distinct(), "key", "left_semi"))
    stored = latest_lists(known).select("key", "seq", F.lit(None).cast("timestamp").alias("ts"), "ids")
    steps = list_transitions(stored.withColumn("new_record", F.lit(False)).unionByName(added.withColumn("new_record", F.lit(True))))
    moves = cut_lineage(retracting_flat_map(steps.where("new_record")).select("user_id", "group_id", "seq", "pos"), "load_moves")
    users = cut_lineage(valid_users(as_log(new_users)).select("key", "seq", "user"), "load_users")
    touched = cut_lineage(moves.select("user_id").union(users.select("key")).distinct(), "load_touched")

    old_moves = flat_rows(lists_log, buckets).join(touched, "user_id", "left_semi").select("user_id", "group_id", "seq", "pos")
    old_moves = cut_lineage(current_assignment(old_moves), "load_old_moves")
    old_users = valid_users(users_log.join(touched.withColumnRenamed("user_id", "key"), "key", "left_semi"))
    old_users = cut_lineage(live_users(old_users).select("key", "seq", "user"), "load_old_users")

    def group_of(assignment: DataFrame, live: DataFrame, name: str) -> DataFrame:
        return assignment.join(live, F.col("user_id") == F.col("key")).select(F.col("key").alias("user_key"), F.col("group_id").alias(name))

    before = group_of(old_moves, old_users, "before")
    after = group_of(current_assignment(old_moves.unionByName(moves)), live_users(old_users.unionByName(users)), "after")
    both = before.join(after, "user_key", "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    changes = F.array(
        F.struct(F.col("before").alias("group_id"), F.lit("left").alias("change")),
        F.struct(F.col("after").alias("group_id"), F.lit("joined").alias("change")),
    )
    return both.select("user_key", F.inline(changes)).where("group_id is not null").select("group_id", "user_key", "change")
