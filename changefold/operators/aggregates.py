"""Grouping a keyed table by a value field, and keeping the groups current.

* :func:`collect_members` -- current members per group, numbered in order;
* :func:`rekey_by_group` -- a user table re-keyed by group as a change log:
  a move retracts from the old group (pos 0) and adds to the new (pos 1);
* :func:`retracting_aggregate` -- each group's full member list after every
  change, null when the group empties;
* :func:`empty_group_tombstones` -- the changes after which a group is empty.

All take the applied records of a user-like log: key, seq, pos, and ``user``
(struct id, name, group; null for a delete).  A null group belongs to no
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.json_codec import MEMBERS_TYPE
from changefold.operators.ordering import SeqBuckets, arrival_order, next_row, number_within, previous_row, running_sum

#: Fewest and most lists of a group that are built together.
SHORTEST_STRETCH, LONGEST_STRETCH = 16, 1000


def collect_members(live: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """group_id, position, member_key, user_id, name from a current table.

    ``live``: key, seq, user -- one row per live key.  Members with a null
    group are left out; ``position`` orders a group's members by ``seq``.
    """
    df = live.where(F.col("user.group").isNotNull()).select(
        F.col("user.group").alias("group_id"),
        F.col("key").alias("member_key"),
        "seq",
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("name"),
    )
    df = number_within(df, ["group_id"], ["seq"], "position", buckets)
    return df.select("group_id", "position", "member_key", "user_id", "name")


def rekey_by_group(
    records: DataFrame, buckets: SeqBuckets | None = None, group_of=lambda user: user.getField("group")
) -> DataFrame:
    """Re-key a user log by group: group_id, member_key, seq, pos, kind, user_id, name.

    ``records``: key, seq, optional pos, user (null = delete) -- applied
    records; copies with equal order count once.  With the key's previous
    value: a retract (pos 0) for its group when it had one and the record
    deletes the key or names another group (null included); an add (pos 1)
    for the record's group when it has one.  When the input has a ``pos``,
    the output ``pos`` is ``2 * pos + 0 or 1``, so output order follows input
    order.  ``group_of(user)`` selects the new key from a value (default: its
    ``group`` field); a null key belongs to no group.
    """
    has_pos = "pos" in records.columns
    order = ["seq", "pos"] if has_pos else ["seq"]
    base = F.col("pos") * 2 if has_pos else F.lit(0)
    extra = [c for c in ("batch", "ts") if c in records.columns]
    df = records.select("key", *order, *extra, "user")
    df = previous_row(df, ["key"], arrival_order(df, *order), order + ["user"], "prev", buckets)
    same = F.col("prev.seq") == F.col("seq")
    if has_pos:
        same = same & (F.col("prev.pos") == F.col("pos"))
    df = df.where(F.col("prev").isNull() | ~same)
    g0 = group_of(F.col("prev.user"))
    g1 = group_of(F.col("user"))
    retract = F.when(
        g0.isNotNull() & ~g0.eqNullSafe(g1),
        F.struct(
            g0.alias("group_id"),
            (base + 0).cast("int").alias("pos"),
            F.lit("retract").alias("kind"),
            F.col("prev.user.id").alias("user_id"),
            F.col("prev.user.name").alias("name"),
        ),
    )
    add = F.when(
        g1.isNotNull(),
        F.struct(
            g1.alias("group_id"),
            (base + 1).cast("int").alias("pos"),
            F.lit("add").alias("kind"),
            F.col("user.id").alias("user_id"),
            F.col("user.name").alias("name"),
        ),
    )
    rows = F.filter(F.array(retract, add), lambda r: r.isNotNull())
    return df.select("key", "seq", *extra, F.explode(rows).alias("r")).select(
        F.col("r.group_id").alias("group_id"),
        F.col("key").alias("member_key"),
        "seq",
        F.col("r.pos").alias("pos"),
        *extra,
        F.col("r.kind").alias("kind"),
        F.col("r.user_id").alias("user_id"),
        F.col("r.name").alias("name"),
    )


def list_stretches(changes: DataFrame, buckets: SeqBuckets | None = None, per: Column | None = None) -> DataFrame:
    """What :func:`retracting_aggregate` builds its lists from, one row a stretch: group_id, _entries, _heads.

    ``_entries`` holds the member versions live somewhere in the stretch, in list order, with their first and last list.
    """
    extra = ["ts"] if "ts" in changes.columns else []
    order = ["seq", "pos"]
    df = number_within(changes, ["group_id"], order, "n", buckets)
    # _listed: 1 if the change gets a list.  _lists: how many lists the group has up to this change.
    if per is None:
        df = df.withColumns({"_listed": F.lit(1), "_lists": F.col("n")})
    else:
        df = next_row(df.withColumn("_per", per), ["group_id", "_per"], order, ["n"], "_later", buckets)
        df = df.withColumn("_listed", F.col("_later").isNull().cast("int")).drop("_later", "_per")
        df = running_sum(df, ["group_id"], order, F.col("_listed"), "_lists", buckets)
        df = df.withColumn("_lists", F.col("_lists").cast("int"))
    df = next_row(df, ["group_id", "member_key"], order, ["_lists", "_listed"], "_next", buckets)
    is_add = F.col("kind") == "add"
    start = F.col("_lists") - F.col("_listed") + 1
    replaced = F.col("_next._lists") - F.col("_next._listed")
    groups = df.groupBy("group_id").agg(
        F.max("_lists").alias("_last"),
        F.sum(F.when(is_add, F.coalesce(replaced, F.lit(0)) - start + 1)).alias("_ended"),
        F.count_if(is_add & F.col("_next").isNull()).alias("_open"),
    )
    # The average list length, as long stretches of short lists and short stretches of long lists both cost more.
    length = (F.coalesce("_ended", F.lit(0)) / F.col("_last") + F.col("_open")).cast("int")
    stretch_length = F.least(F.greatest(length, F.lit(SHORTEST_STRETCH)), F.lit(LONGEST_STRETCH)).alias("_length")
    df = df.join(groups.select("group_id", "_last", stretch_length), "group_id", "inner")
    end = F.when(is_add, F.coalesce(replaced, F.col("_last"))).otherwise(F.col("_lists"))
    # A version's place in the list is its own change number: n follows (seq, pos).
    member = F.struct(F.col("user_id").alias("id"), F.col("name").alias("name"), F.col("group_id").alias("group"))
    entry = F.struct(F.col("n").alias("order"), F.col("_start").alias("start"), F.col("_end").alias("end"), member.alias("m"))
    head = F.struct(F.col("_start").alias("list"), "seq", "pos", *extra)

    def stretch(number: Column) -> Column:
        return F.floor((number - 1) / F.col("_length")).cast("int")

    spans = df.withColumns({"_start": start, "_end": end}).where("_start <= _end").select(
        "group_id",
        F.posexplode(F.sequence(stretch(F.col("_start")), stretch(F.col("_end")))).alias("_k", "_stretch"),
        F.when(is_add, entry).alias("entry"),
        F.when(F.col("_listed") == 1, head).alias("head"),
    )
    # A small stretch can make much output, so its tasks are not merged by the size of their input.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = spans.withColumn("head", F.when(F.col("_k") == 0, F.col("head"))).repartition(tasks, "group_id", "_stretch")
    return spans.groupBy("group_id", "_stretch").agg(
        F.array_sort(F.collect_list("entry")).alias("_entries"), F.collect_list("head").alias("_heads")
    )


def retracting_aggregate(
    changes: DataFrame, buckets: SeqBuckets | None = None, finish=None, per: Column | None = None
) -> DataFrame:
    """Each group's member list after each of its changes: group_id, seq, pos, members.

    With ``per`` (an expression over ``changes``, such as a time interval), only
    the last change of each group and value of ``per`` gets a list; the lists in
    between are never built.

    ``changes``: rows of :func:`rekey_by_group` (``ts`` carried when
    present).  A member's list entry is {id, name, group}; a list is ordered
    by the (seq, pos) of the members' latest records; ``members`` is null
    when the group is empty.

    A group's lists are numbered in order and cut into stretches, about as many
    lists each as a list has members.  An added member version is live from its
    own change until just before the member's next change in that group (or the
    group's last list).
    It is copied once to each stretch that it is live in, and the lists are
    built there, one after the other, from the versions live at each: full lists
    are never shuffled.  A change that gets a list also carries its seq, pos and
    ts there, so no join back is needed.  ``finish(members)``,
    when given, turns each member array into the output column ``members``
    (any aggregate over the live members, e.g. ``F.size``), so no subtractor
    has to be written.  A group with many changes has many stretches, which are
    spread over all tasks.
    """
    extra = ["ts"] if "ts" in changes.columns else []
    stretches = list_stretches(changes, buckets, per)
    lists = stretches.select("group_id", "_entries", F.explode("_heads").alias("_head"))
    number = F.col("_head.list")
    live = F.filter("_entries", lambda e: (e.getField("start") <= number) & (e.getField("end") >= number))
    lists = lists.select("group_id", "_head", F.transform(live, lambda e: e.getField("m")).alias("_members"))
    members = F.when(F.size("_members") > 0, F.col("_members")).cast(MEMBERS_TYPE)
    return lists.select(
        "group_id",
        F.col("_head.seq").alias("seq"),
        F.col("_head.pos").alias("pos"),
        *[F.col(f"_head.{c}").alias(c) for c in extra],
        (finish(members) if finish else members).alias("members"),
    )


def live_member_counts(changes: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Add ``live``: the group's member count after each change row.

    A running sum per group: an add of a member not yet in the group is +1,
    a replacement within the group 0, a retract -1.
    """
    df = previous_row(changes, ["group_id", "member_key"], ["seq", "pos"], ["kind"], "_before", buckets)
    was_in = F.col("_before.kind") == "add"
    delta = (
        F.when(F.col("kind") == "retract", F.lit(-1)).when(F.coalesce(was_in, F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    )
    return running_sum(df, ["group_id"], ["seq", "pos"], delta, "live", buckets).drop("_before")


def empty_group_tombstones(changes: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """group_id, seq of each change after which a group that had members has none."""
    df = live_member_counts(changes, buckets)
    return df.where((F.col("kind") == "retract") & (F.col("live") == 0)).select("group_id", "seq")


def update_volume(changes: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """group_id, updates, deletes, member_entries, max_members of the every-change output.

    What :func:`retracting_aggregate` would emit per group -- one list per
    change, a delete when the group empties -- measured from running member
    counts, without building a single list.
    """
    df = live_member_counts(changes, buckets)
    return df.groupBy("group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("updates"),
        F.count_if(F.col("live") == 0).cast("bigint").alias("deletes"),
        F.sum("live").cast("bigint").alias("member_entries"),
        F.max("live").cast("bigint").alias("max_members"),
    )
