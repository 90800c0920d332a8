"""Batch jobs compared with the DuckDB reference SQL on the small and odd tables."""

import os

import duckdb
import pytest

from changefold.plans import jobs
from changefold.plans import reference_sql as R

TABLES = ["user_lists", "user_records", "group_assignments", "grouped_users", "published_groups", "keyed_lines"]

CASES = [
    (jobs.user_groups_snapshot, R.CURRENT_USER_GROUPS_SQL),
    (jobs.user_groups_association, R.ASSOCIATION_GROUPS_SQL),
    (jobs.group_sizes, R.GROUP_SIZES_SQL),
    (jobs.largest_groups, R.LARGEST_GROUPS_SQL),
    (jobs.ungrouped_users, R.UNGROUPED_USERS_SQL),
    (jobs.unknown_members, R.UNKNOWN_MEMBERS_SQL),
    (jobs.lost_members, R.LOST_MEMBERS_SQL),
    (jobs.multi_group_users, R.MULTI_GROUP_USERS_SQL),
    (jobs.latest_by_key, R.LATEST_USERS_SQL),
    (jobs.table_changes, R.USER_VALUE_CHANGES_SQL),
    (jobs.retracting_flat_map, R.RETRACTING_FLAT_MAP_SQL),
    (jobs.cascade_delete, R.CASCADE_DELETE_SQL),
    (jobs.removed_keys, R.REMOVED_KEYS_SQL),
    (jobs.explode_members, R.EXPLODED_MEMBERS_SQL),
    (jobs.ordering_hazards, R.ORDERING_HAZARDS_SQL),
    (jobs.table_join, R.USER_JOIN_SQL),
    (jobs.compact_log, R.COMPACTED_USER_LOG_SQL),
    (jobs.drop_noop_updates, R.REAL_USER_CHANGES_SQL),
    (jobs.coalesce_updates, R.COMMIT_INTERVAL_UPDATES_SQL),
    (jobs.count_records, R.LOG_COUNTS_SQL),
    (jobs.partition_load, R.PARTITION_LOAD_SQL),
    (jobs.hot_keys, R.HOT_KEYS_SQL),
    (jobs.timestamp_regressions, R.TIMESTAMP_REGRESSIONS_SQL),
    (jobs.oversized_records, R.OVERSIZED_RECORDS_SQL),
    (jobs.drop_redelivered_records, R.REDELIVERY_FREE_LOGS_SQL),
    (jobs.split_tombstones, R.TOMBSTONE_SPLIT_SQL),
    (jobs.payload_key_mismatch, R.PAYLOAD_KEY_MISMATCH_SQL),
    (jobs.read_table, R.PUBLISHED_TABLE_SQL),
    (jobs.import_keyed_text, R.KEYED_TEXT_IMPORT_SQL),
    (jobs.daily_membership_churn, R.DAILY_CHURN_SQL),
]


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    cols, expected = duck(tables, sql)
    df = job(spark, tables)
    assert df.columns == cols
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(v) for v in row) for row in expected), key=repr)
    assert len(got) == len(want)
    assert got == want
