"""Batch jobs over a data set folder of keyed logs, one function per job.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet table
per log (``user_lists.parquet``, ``user_records.parquet``, ...).  Jobs return a
DataFrame; jobs whose purpose is to write (logs, quarantines, current tables)
write below a fresh folder of the session's checkpoint directory and return
what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators import aggregates as AG
from changefold.operators import audits as AU
from changefold.operators import deltas as DE
from changefold.operators import erasure as ER
from changefold.operators import flatmap as FM
from changefold.operators import joins as JN
from changefold.operators import membership as MB
from changefold.operators import partitions as PT
from changefold.operators import parts as PA
from changefold.operators import tables as TB
from changefold.operators.ordering import DEFAULT_ROWS_PER_BUCKET, SeqBuckets, hot_keys_apart, plan_buckets, value_at_rank
from changefold.operators.records import decode_group_lists, decode_id_lists, decode_users, valid_lists, valid_users
from changefold.plans import history as HI
from changefold.plans import reports as RP
from changefold.plans import user_groups as UG
from changefold.sources import logs as LG
from changefold.sources import text_import as TI
from changefold.workspace import cut_lineage, run_folder

MESSAGE_LIMIT = 1 << 20  # bytes; the message size limit of the log store


def _log(spark: SparkSession, d: str, name: str) -> DataFrame:
    return LG.load_table(spark, d, name)


def _logs(spark: SparkSession, d: str, names) -> dict[str, DataFrame]:
    return {n: _log(spark, d, n) for n in names}


ROWS_PER_BUCKET_SETTING = "changefold.rowsPerBucket"


def _buckets(*logs: DataFrame) -> SeqBuckets | None:
    """Bucket plan for the per-key ordered steps over ``logs``.

    The target rows per bucket come from the session setting
    ``changefold.rowsPerBucket`` when present.
    """
    spark = logs[0].sparkSession
    rows = int(spark.conf.get(ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET)))
    seqs = reduce(lambda a, b: a.unionByName(b), [df.select("seq") for df in logs])
    return plan_buckets(seqs, rows_per_bucket=rows)


def _lists_users(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, SeqBuckets | None]:
    lists, users = _log(spark, d, "user_lists"), _log(spark, d, "user_records")
    return lists, users, _buckets(lists, users)


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- sources and sinks -----------------------------------------------------


def read_log(spark: SparkSession, d: str) -> DataFrame:
    """The list log in change-log form: key, value, seq, pos, ts; rows as stored."""
    return LG.read_log(spark, LG.table_path(d, "user_lists"))


def read_table(spark: SparkSession, d: str) -> DataFrame:
    """The published groups log as its consumers see it: key, value, seq, batch_ts."""
    return RP.published_table(_log(spark, d, "published_groups"))


def write_log(spark: SparkSession, d: str) -> DataFrame:
    """Append the list log to a new log folder and read it back."""
    path = run_folder(spark, "write_log") + "/user_lists"
    LG.write_log(_log(spark, d, "user_lists").select("seq", "source_partition", "ts", "key", "value"), path)
    return LG.load_log(spark, path).select("seq", "source_partition", "ts", "key", "value")


def import_keyed_text(spark: SparkSession, d: str) -> DataFrame:
    """Load key|value lines into per-topic logs; rejected lines are written apart."""
    accepted, rejected = TI.split_lines(_log(spark, d, "keyed_lines"))
    base = run_folder(spark, "import_keyed_text")
    rejected.write.parquet(f"{base}/rejected")
    accepted.write.partitionBy("topic").parquet(f"{base}/logs")
    return spark.read.parquet(f"{base}/logs").select(*TI.IMPORT_COLUMNS)


def export_logs(spark: SparkSession, d: str) -> DataFrame:
    """Dump the five logs as key TAB value text, one folder per log, in seq order."""
    logs = _logs(spark, d, LG.ALL_LOGS)
    base = run_folder(spark, "export_logs")
    for name, log in logs.items():
        AU.export_lines({name: log}).orderBy("seq").select("line").write.text(f"{base}/{name}")
    return AU.export_lines(logs)


def compact_log(spark: SparkSession, d: str) -> DataFrame:
    """Compact the user log: latest record per key, deletes kept; written out."""
    compacted = TB.compact_log(_log(spark, d, "user_records"))
    return _write_read(spark, compacted, run_folder(spark, "compact_log"))


def order_input_logs(spark: SparkSession, d: str) -> DataFrame:
    """The list and user logs in one common order that keeps the order of each partition."""
    logs = _logs(spark, d, ["user_lists", "user_records"])
    return PT.common_order(logs, _buckets(*logs.values()))


def drop_redelivered_records(spark: SparkSession, d: str) -> DataFrame:
    """The four input logs without redelivered copies: log, seq, key, value, ts; nothing else dropped."""
    return AU.drop_redelivered(_logs(spark, d, LG.INPUT_LOGS))


def split_tombstones(spark: SparkSession, d: str) -> DataFrame:
    """Write deletes and upserts of the user log as two outputs in one pass; returns seq, key, kind.

    The outputs are the folders ``kind=upsert`` and ``kind=delete``, each with whole records.
    """
    log = LG.distinct_records(_log(spark, d, "user_records"))
    base = run_folder(spark, "split_tombstones")
    TB.tombstone_kinds(log).write.partitionBy("kind").parquet(base)
    return spark.read.parquet(base).select("seq", "key", "kind")


def count_records(spark: SparkSession, d: str) -> DataFrame:
    """Records, deletes and distinct records of each of the five logs, as a consumer counts messages."""
    return AU.count_records(_logs(spark, d, LG.ALL_LOGS))


# --- codecs ----------------------------------------------------------------


def decode_user_records(spark: SparkSession, d: str) -> DataFrame:
    """User values decoded once at the source: key, seq, is_delete, valid, user_id, name, group_id."""
    log = LG.distinct_records(_log(spark, d, "user_records").where(F.col("key").isNotNull()))
    df = decode_users(log.select("key", "seq", "value"))
    return df.select(
        "key",
        "seq",
        "is_delete",
        F.col("reason").isNull().alias("valid"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("name"),
        F.col("user.group").alias("group_id"),
    )


def decode_id_lists_job(spark: SparkSession, d: str) -> DataFrame:
    """Membership lists decoded once at the source: key, seq, is_delete, valid, ids (nulls and repeats kept)."""
    log = LG.distinct_records(_log(spark, d, "user_lists").where(F.col("key").isNotNull()))
    df = decode_id_lists(log.select("key", "seq", "value"))
    return df.select("key", "seq", "is_delete", F.col("reason").isNull().alias("valid"), "ids")


def decode_group_lists_job(spark: SparkSession, d: str) -> DataFrame:
    """Published group values decoded into member structs: key, seq, is_delete, valid, members."""
    log = LG.distinct_records(_log(spark, d, "published_groups"))
    return decode_group_lists(log.select("key", "seq", "value")).select("key", "seq", "is_delete", "valid", "members")


def encode_group_values(spark: SparkSession, d: str) -> DataFrame:
    """The current groups as the compact JSON text the output log carries: group_id, value."""
    lists, users, b = _lists_users(spark, d)
    return UG.encode_groups(UG.snapshot(lists, users, b))


# --- one-log operators -----------------------------------------------------


def latest_by_key(spark: SparkSession, d: str) -> DataFrame:
    """The current users table: per key the latest applicable record, absent after a delete."""
    live = TB.live_users(valid_users(_log(spark, d, "user_records")))
    return live.select("key", "seq", F.col("user.id").alias("user_id"), F.col("user.name").alias("name"))


def table_changes(spark: SparkSession, d: str) -> DataFrame:
    """The user log as a change stream: each applicable record with the key's previous value text."""
    log = _log(spark, d, "user_records")
    return TB.table_changes(valid_users(log), _buckets(log))


def drop_noop_updates(spark: SparkSession, d: str) -> DataFrame:
    """The user log without records that repeat the key's previous value (repeated deletes included)."""
    log = _log(spark, d, "user_records")
    return TB.drop_noop_updates(log, _buckets(log))


def coalesce_updates(spark: SparkSession, d: str) -> DataFrame:
    """The last record per key and one-second commit interval, deletes kept, as a record cache emits."""
    return TB.coalesce_updates(_log(spark, d, "user_records"), "1 second")


def _transitions(spark: SparkSession, d: str) -> DataFrame:
    log = _log(spark, d, "user_lists")
    return UG.transitions(log, _buckets(log))


def explode_members(spark: SparkSession, d: str) -> DataFrame:
    """One (group, user) row per non-null element of each applicable membership list."""
    return FM.explode_members(valid_lists(LG.distinct_records(_log(spark, d, "user_lists"))))


def retracting_flat_map(spark: SparkSession, d: str) -> DataFrame:
    """Membership lists expanded into user-to-group records, with deletes for users who left."""
    return FM.retracting_flat_map(_transitions(spark, d))


def removed_keys(spark: SparkSession, d: str) -> DataFrame:
    """Per new membership list, the distinct users the group's previous list held and this one does not."""
    return FM.removed_keys(_transitions(spark, d))


def cascade_delete(spark: SparkSession, d: str) -> DataFrame:
    """Per group delete, one delete for each entry of the list the group had stored."""
    return FM.cascade_delete(_transitions(spark, d))


def association_flat_map(spark: SparkSession, d: str) -> DataFrame:
    """Membership lists as (group, user, present) records: one group never touches another's pairs."""
    return FM.association_flat_map(_transitions(spark, d)).select("group_id", "user_id", "seq", "present")


def membership_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Stretches of input order during which each user held one group, under last-write rules."""
    log = _log(spark, d, "user_lists")
    b = _buckets(log)
    flat = UG.flat_rows(log, b)
    if b is not None:
        flat = cut_lineage(flat, "flat_rows")
    return hot_keys_apart([(flat, "user_id")], MB.membership_intervals, b)


def daily_membership_churn(spark: SparkSession, d: str) -> DataFrame:
    """Per group and UTC day: list records, members added and members removed."""
    log = _log(spark, d, "user_lists")
    return RP.daily_churn(log, _buckets(log))


def ordering_hazards(spark: SparkSession, d: str) -> DataFrame:
    """Users listed by several groups (and partitions), whose group depends on record order."""
    return RP.ordering_hazards(_log(spark, d, "user_lists"))


def approx_distinct_members(spark: SparkSession, d: str) -> DataFrame:
    """group_id, approx_members: estimate of distinct ids ever listed, from a HyperLogLog sketch of 2^14 registers."""
    lists = valid_lists(_log(spark, d, "user_lists"))
    ids = lists.select("key", F.explode_outer("ids").alias("user_id"))
    return ids.groupBy(F.col("key").alias("group_id")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)), F.lit(0)).cast("double").alias("approx_members")
    )


# --- grouped users ---------------------------------------------------------


def _grouped(spark: SparkSession, d: str) -> tuple[DataFrame, SeqBuckets | None]:
    log = _log(spark, d, "grouped_users")
    return valid_users(log).select("key", "seq", "ts", "user"), _buckets(log)


def rekey_by_group(spark: SparkSession, d: str) -> DataFrame:
    """The grouped-users log re-keyed by group: retract from the old group, add to the new."""
    records, b = _grouped(spark, d)
    return AG.rekey_by_group(records.drop("ts"), b)


def retracting_aggregate(spark: SparkSession, d: str) -> DataFrame:
    """Each group's member list after every change of the grouped-users log; null when emptied."""
    records, b = _grouped(spark, d)
    return AG.retracting_aggregate(AG.rekey_by_group(records.drop("ts"), b), b)


def empty_group_tombstones(spark: SparkSession, d: str) -> DataFrame:
    """The changes after which a group loses its last member and must be published as a delete."""
    records, b = _grouped(spark, d)
    return AG.empty_group_tombstones(AG.rekey_by_group(records.drop("ts"), b), b)


def collect_members(spark: SparkSession, d: str) -> DataFrame:
    """The grouped-users table collected into one ordered member list per group."""
    records, b = _grouped(spark, d)
    return AG.collect_members(TB.live_users(records), b)


# --- joins -----------------------------------------------------------------


def _assignments(spark: SparkSession, d: str) -> DataFrame:
    log = _log(spark, d, "group_assignments").where(F.col("key").isNotNull())
    return log.select("key", "seq", F.lit(0).alias("pos"), F.col("value").alias("group_id"))


def table_join(spark: SparkSession, d: str) -> DataFrame:
    """Current users joined with the current user-to-group mapping: user_key, user_id, name, group_id."""
    users = TB.live_users(valid_users(_log(spark, d, "user_records")))
    groups = TB.latest_by_key(_assignments(spark, d), ["group_id"]).where(F.col("group_id").isNotNull())
    j = JN.table_join(users.select("key", "user"), groups.select("key", "group_id"))
    return j.select(
        F.col("key").alias("user_key"), F.col("user.id").alias("user_id"), F.col("user.name").alias("name"), "group_id"
    )


def table_join_changelog(spark: SparkSession, d: str) -> DataFrame:
    """Change log of the users/mapping join: each record emits while the other side exists."""
    ulog, alog = _log(spark, d, "user_records"), _log(spark, d, "group_assignments")
    users = valid_users(ulog).select("key", "seq", F.lit(0).alias("pos"), "user")
    out = JN.table_join_changelog(users, _assignments(spark, d), _buckets(ulog, alog))
    return out.select("user_key", "seq", "is_delete", "user_id", "name", "group_id")


def foreign_key_join_changelog(spark: SparkSession, d: str) -> DataFrame:
    """Change log of (group, user) associations joined with users: a user change reaches every association."""
    lists, ulog, b = _lists_users(spark, d)
    assoc = cut_lineage(FM.association_flat_map(UG.transitions(lists, b)), "associations")

    def join(associations: DataFrame, log: DataFrame, buckets: SeqBuckets | None) -> DataFrame:
        return JN.foreign_key_join_changelog(associations, valid_users(log).select("key", "seq", "user"), buckets)

    return hot_keys_apart([(assoc, "user_id"), (ulog, "key")], join, b)


# --- the user-groups job and its reports -----------------------------------


def user_groups_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Current groups, with invalid input records quarantined and the table written."""
    lists, users, b = _lists_users(spark, d)
    base = run_folder(spark, "user_groups")
    AU.validate_logs({"user_lists": lists, "user_records": users}).write.parquet(f"{base}/quarantine")
    return _write_read(spark, UG.snapshot(lists, users, b), f"{base}/groups")


def user_groups_association(spark: SparkSession, d: str) -> DataFrame:
    """Association-mode groups (no member lost), with invalid records quarantined and the table written."""
    lists, users, _ = _lists_users(spark, d)
    base = run_folder(spark, "user_groups_association")
    AU.validate_logs({"user_lists": lists, "user_records": users}).write.parquet(f"{base}/quarantine")
    return _write_read(spark, UG.association(lists, users), f"{base}/groups")


def user_groups_changelog(spark: SparkSession, d: str) -> DataFrame:
    """Every group update, deletes included: group_id, seq, pos, ts, value."""
    lists, users, b = _lists_users(spark, d)
    changes = cut_lineage(UG.group_changes(lists, users, b), "group_changes")
    return UG.lists_log(changes, b)


def user_groups_per_commit(spark: SparkSession, d: str) -> DataFrame:
    """The last update of each group per one-second commit interval."""
    lists, users, b = _lists_users(spark, d)
    changes = cut_lineage(UG.group_changes(lists, users, b), "group_changes")
    return UG.per_commit(changes, b)


def lower_median_list_seq(spark: SparkSession, d: str) -> int:
    """The lower median of the distinct seq values of the list log."""
    seqs = _log(spark, d, "user_lists").select("seq")
    n = seqs.distinct().count()
    return value_at_rank(seqs, "seq", (n - 1) // 2)


def user_groups_as_of(spark: SparkSession, d: str, as_of_seq: int | None = None) -> DataFrame:
    """Groups as of a point in the input order (default: the lower median list seq)."""
    lists, users, b = _lists_users(spark, d)
    s = lower_median_list_seq(spark, d) if as_of_seq is None else as_of_seq
    return UG.snapshot(lists.where(F.col("seq") <= s), users.where(F.col("seq") <= s), b)


def membership_diff(spark: SparkSession, d: str, s1: int | None = None, s2: int | None = None) -> DataFrame:
    """Who joined and left between two points (default: the list seqs at 1/3 and 2/3)."""
    lists, users, b = _lists_users(spark, d)
    if s1 is None or s2 is None:
        seqs = lists.select("seq")
        n = seqs.distinct().count()
        s1, s2 = value_at_rank(seqs, "seq", n // 3), value_at_rank(seqs, "seq", (2 * n) // 3)
    before = UG.snapshot(lists.where(F.col("seq") <= s1), users.where(F.col("seq") <= s1), b)
    after = UG.snapshot(lists.where(F.col("seq") <= s2), users.where(F.col("seq") <= s2), b)
    return RP.membership_diff(before, after)


def group_sizes(spark: SparkSession, d: str) -> DataFrame:
    """Member count per current group."""
    lists, users, b = _lists_users(spark, d)
    return RP.group_sizes(UG.snapshot(lists, users, b))


def largest_groups(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The current groups ranked at most ``k`` by member count, ties at the boundary kept."""
    lists, users, b = _lists_users(spark, d)
    return RP.largest_groups(UG.snapshot(lists, users, b), k)


def oversized_groups(spark: SparkSession, d: str, max_bytes: int = MESSAGE_LIMIT) -> DataFrame:
    """Groups whose encoded record would exceed the message size limit, sized without building it."""
    lists, users, b = _lists_users(spark, d)
    return UG.encoded_sizes(UG.snapshot(lists, users, b)).where(F.col("value_bytes") > max_bytes)


def _assignment_and_users(spark: SparkSession, d: str):
    lists, users, b = _lists_users(spark, d)
    return MB.current_assignment(UG.flat_rows(lists, b)), TB.live_users(valid_users(users))


def ungrouped_users(spark: SparkSession, d: str) -> DataFrame:
    """Live users that hold no group and so never appear in the output."""
    assignment, users = _assignment_and_users(spark, d)
    return RP.ungrouped_users(users, assignment)


def unknown_members(spark: SparkSession, d: str) -> DataFrame:
    """Assigned ids with no live user record: they wait in the join and never show."""
    assignment, users = _assignment_and_users(spark, d)
    return RP.unknown_members(assignment, users)


def _both_modes(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """The current groups in association mode and under last-write rules, from one users table."""
    lists, log, b = _lists_users(spark, d)
    users = TB.live_users(valid_users(log))
    if b is not None:
        users = cut_lineage(users, "live_users")
    return UG.association_with(lists, users), UG.snapshot_with(lists, users, b)


def lost_members(spark: SparkSession, d: str) -> DataFrame:
    """Memberships on a group's latest list that last-write rules lose to ordering."""
    return RP.lost_members(*_both_modes(spark, d))


def trace_lost_members(spark: SparkSession, d: str) -> DataFrame:
    """For each membership lost to ordering, the record that took it away and whether the log guarantees that order."""
    lists, _, b = _lists_users(spark, d)
    return HI.lost_member_causes(cut_lineage(lost_members(spark, d), "lost_members"), lists, b)


def user_groups_history(spark: SparkSession, d: str) -> DataFrame:
    """Who was in which group, under which name, from which record to which."""
    lists, users, b = _lists_users(spark, d)
    return HI.membership_history(lists, users, b)


def preview_import(spark: SparkSession, d: str) -> DataFrame:
    """Memberships that loading the key|value lines would add and remove; nothing is loaded."""
    lists, users, b = _lists_users(spark, d)
    records, _ = TI.split_lines(_log(spark, d, "keyed_lines"))
    last = lists.select("seq").unionByName(users.select("seq")).agg(F.max("seq")).first()[0] or 0
    records = records.select("topic", "key", "value", (F.col("seq") + last).alias("seq"))
    # The topics keep their own numbers: list and user records of one number never meet under one key.
    return HI.load_preview(lists, users, records.where("topic = 'user-lists'"), records.where("topic = 'users'"), b)


def multi_group_users(spark: SparkSession, d: str) -> DataFrame:
    """Users in several groups in association mode, with the one group last-write rules keep."""
    return RP.multi_group_users(*_both_modes(spark, d))


def reconcile_tables(spark: SparkSession, d: str) -> DataFrame:
    """Members missing from, extra in, or differing in the published group log."""
    lists, users, b = _lists_users(spark, d)
    return RP.reconcile(UG.snapshot(lists, users, b), _log(spark, d, "published_groups"))


# Partitions of a group-keyed log.
PUBLISHED_PARTITIONS = 12


def publish_changes(spark: SparkSession, groups: DataFrame, published: DataFrame, out_log: str) -> DataFrame:
    """Append to ``out_log`` the changes that bring the published groups up to date.

    The published state is ``published`` (a stored group log) plus everything
    already appended to ``out_log``; only groups whose member list differs are
    appended, as upserts or deletes, so a rerun without new input appends
    nothing.  Every change is a full log record with its own ``seq``, so the
    output reads back as a keyed log.  Returns the changes of this run:
    group_id, change, value.
    """
    cols = ["key", "value", "seq", "batch_ts"]
    state = published.select(*cols)
    if LG.path_exists(spark, out_log):
        state = state.unionByName(spark.read.parquet(out_log).select(*cols))
    changes = RP.group_changes_to_publish(UG.encode_groups(groups), state)
    changes = cut_lineage(changes, "group_changes_to_publish")
    next_seq = state.agg(F.max("seq")).first()[0] or 0
    appended = changes.select(
        (F.lit(next_seq + 1) + F.monotonically_increasing_id()).alias("seq"),
        F.pmod(F.xxhash64("group_id"), F.lit(PUBLISHED_PARTITIONS)).cast("int").alias("source_partition"),
        F.current_timestamp().alias("ts"),
        F.col("group_id").alias("key"),
        "value",
        F.current_timestamp().alias("batch_ts"),
    )
    LG.write_log(appended, out_log)
    return changes


def publish_group_changes(spark: SparkSession, d: str, out_log: str | None = None) -> DataFrame:
    """Changes that bring the published group log up to date, appended to ``out_log`` (by default a new log)."""
    lists, users, b = _lists_users(spark, d)
    out_log = out_log or run_folder(spark, "publish_group_changes") + "/log"
    return publish_changes(spark, UG.snapshot(lists, users, b), _log(spark, d, "published_groups"), out_log)


def publish_groups_in_parts(spark: SparkSession, d: str, max_bytes: int = MESSAGE_LIMIT) -> DataFrame:
    """The published groups log with records above the size limit in parts, written as a log; long invalid values go apart."""
    parts, rejected = PA.in_parts(LG.distinct_records(_log(spark, d, "published_groups")), max_bytes)
    base = run_folder(spark, "publish_groups_in_parts")
    rejected.write.parquet(f"{base}/quarantine")
    return _write_read(spark, parts, f"{base}/log")


def publish_group_deltas(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Group changes as single member changes, appended to ``out``/changes (by default a new folder).

    Full lists go to ``out``/lists.  Only changes after the last one in the log
    are appended and returned, so a rerun without new input appends nothing.
    """
    lists, users, b = _lists_users(spark, d)
    changes = cut_lineage(UG.group_changes(lists, users, b).drop("ts"), "group_changes")
    out = out or run_folder(spark, "publish_group_deltas")
    full, new = hot_keys_apart([(changes, "group_id")], DE.full_lists, b), DE.member_changes(changes)
    if LG.path_exists(spark, f"{out}/changes"):
        done = spark.read.parquet(f"{out}/changes").agg(F.max("seq")).first()[0]
        if done is not None:
            full, new = full.where(F.col("as_of_seq") > done), new.where(F.col("seq") > done)
    # Lists first: if the job stops in between, the next run appends them again, which readers allow for.
    full.write.mode("append").parquet(f"{out}/lists")
    new.write.mode("append").parquet(f"{out}/changes")
    return new


def erase_deleted_users(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Records that name deleted users, with what becomes of each: log, seq, key, change, value.

    Writes the cleaned logs to ``out`` (by default a new folder) under their own
    names, and the records that can't be searched to ``out``/unsearchable.
    """
    logs = _logs(spark, d, LG.ALL_LOGS)
    out = out or run_folder(spark, "erase_deleted_users")
    found = ER.records_to_erase(logs, ER.deleted_users(logs["user_records"]))
    found = _write_read(spark, found, f"{out}/changes")
    for name, log in logs.items():
        ER.erase_records(log, found.where(F.col("log") == name)).write.parquet(LG.table_path(out, name))
    ER.unsearchable(_logs(spark, out, LG.ALL_LOGS)).write.parquet(f"{out}/unsearchable")
    return found


def group_update_volume(spark: SparkSession, d: str) -> DataFrame:
    """Per group, the updates and member entries the every-change job emits."""
    lists, users, b = _lists_users(spark, d)
    changes = UG.group_changes(lists, users, b).select("group_id", "member_key", "seq", "pos", "kind")
    if b is not None:
        changes = cut_lineage(changes, "group_changes")
    return hot_keys_apart([(changes, "group_id")], AG.update_volume, b)


def partition_order_divergence(spark: SparkSession, d: str) -> DataFrame:
    """Memberships that change when lists are applied partition by partition instead of in seq order."""
    lists, users, b = _lists_users(spark, d)
    flat = FM.retracting_flat_map(UG.transitions(lists, b), carry=["source_partition"])
    live = TB.live_users(valid_users(users))
    in_seq = UG.assigned_members(MB.current_assignment(flat), live, b)
    alt = RP.partition_order_assignment(flat).select(
        "user_id", "group_id", F.lit(0).cast("bigint").alias("seq"), F.lit(0).alias("pos")
    )
    in_part = alt.join(live, alt.user_id == live.key, "inner").select("group_id", F.col("key").alias("user_key"))
    return RP.divergence(in_seq, in_part)


def amplification_report(spark: SparkSession, d: str) -> DataFrame:
    """Records in and out of each stage of the user-groups job.

    Each stage's output is materialized once and feeds the next stage.  Every
    group change causes one list, so the lists are counted without building them.
    """
    lists, users, b = _lists_users(spark, d)
    flat = cut_lineage(UG.flat_rows(lists, b), "flat_rows")
    joined = cut_lineage(hot_keys_apart([(flat, "user_id"), (users, "key")], UG.join_flat_rows, b), "joined_changes")
    changes = cut_lineage(hot_keys_apart([(joined, "user_key")], UG.rekey_joined, b), "group_changes")
    per_commit = changes.select("group_id", UG.commit_second()).distinct()
    counted = {
        "user_lists": lists.agg(F.count_distinct("seq")).first()[0],
        "user_records": users.agg(F.count_distinct("seq")).first()[0],
    }
    sizes = {name: df.count() for name, df in
             [("flat", flat), ("joined", joined), ("changes", changes), ("per_commit", per_commit)]}
    stages = [
        ("retracting_flat_map", counted["user_lists"], sizes["flat"]),
        ("table_join", sizes["flat"] + counted["user_records"], sizes["joined"]),
        ("rekey_by_group", sizes["joined"], sizes["changes"]),
        ("retracting_aggregate", sizes["changes"], sizes["changes"]),
        ("per_commit", sizes["changes"], sizes["per_commit"]),
    ]
    rows = [(i + 1, name, int(a_), int(z), (z / a_) if a_ else None) for i, (name, a_, z) in enumerate(stages)]
    return spark.createDataFrame(
        rows, "step int, stage string, records_in bigint, records_out bigint, amplification double"
    )


# --- audits ----------------------------------------------------------------


def partition_load(spark: SparkSession, d: str) -> DataFrame:
    """Records, keys and value bytes per source partition of each log, to judge skew."""
    return AU.partition_load(_logs(spark, d, LG.ALL_LOGS))


def hot_keys(spark: SparkSession, d: str, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of a log's records."""
    return AU.hot_keys(_logs(spark, d, LG.ALL_LOGS), threshold)


def timestamp_regressions(spark: SparkSession, d: str) -> DataFrame:
    """Records whose timestamp is older than an earlier record of the same key (late records)."""
    logs = _logs(spark, d, LG.INPUT_LOGS)
    return AU.timestamp_regressions(logs, {name: _buckets(log) for name, log in logs.items()})


def payload_key_mismatch(spark: SparkSession, d: str) -> DataFrame:
    """User records whose payload id differs from the record key."""
    users = valid_users(_log(spark, d, "user_records")).where(F.col("user").isNotNull())
    return (
        users.where(~F.col("user.id").eqNullSafe(F.col("key")))
        .select("key", "seq", F.col("user.id").alias("user_id"))
        .dropDuplicates(["seq"])
    )


def oversized_records(spark: SparkSession, d: str, max_bytes: int = MESSAGE_LIMIT) -> DataFrame:
    """Stored list and published records whose value exceeds the message size limit."""
    return AU.oversized_records(_logs(spark, d, ["user_lists", "published_groups"]), max_bytes)


def approx_value_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50, p90, p99 and the exact maximum of value sizes per log."""
    return AU.value_size_quantiles(_logs(spark, d, LG.ALL_LOGS))


def validate_input_logs(spark: SparkSession, d: str) -> DataFrame:
    """Sort the input logs into valid records and a quarantine with reasons; count the latter by log and reason.

    Both outputs hold whole records, the valid ones as they came, redelivered copies included.
    """
    base = run_folder(spark, "validate_input_logs")
    checked = AU.checked_logs(_logs(spark, d, LG.INPUT_LOGS)).withColumn("valid", F.col("reason").isNull())
    checked.write.partitionBy("valid").parquet(f"{base}/records")
    quarantine = spark.read.parquet(f"{base}/records").where("not valid").dropDuplicates(["log", "seq"])
    q = _write_read(spark, quarantine.drop("valid"), f"{base}/quarantine")
    q.groupBy("log", "reason").agg(F.count(F.lit(1)).alias("records")).write.parquet(f"{base}/counts")
    return q.select("log", "seq", "key", "reason")

