"""Reference SQL (DuckDB) stating what several jobs compute, over the same tables.

Each constant is one self-contained query over views named after the tables
(``user_lists``, ``user_records``, ...).  They restate the rules in plain SQL
-- windows over each key in seq order, no buckets, no state -- and serve as
an independent check of the Spark jobs on small data.  Timestamps are given
as UTC wall-clock values.
"""

# Applicable records of the two input logs: distinct rows with a key and a
# null or valid value, decoded.
_APPLIED = """
WITH
ur AS (SELECT DISTINCT * FROM user_records),
uj AS (SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS j FROM ur WHERE key IS NOT NULL),
uo AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS o FROM uj),
uv AS (
  SELECT key, seq, ts, value,
         CASE WHEN value IS NOT NULL THEN json_extract_string(o, '$.id') END AS user_id,
         CASE WHEN value IS NOT NULL THEN json_extract_string(o, '$.name') END AS name,
         CASE WHEN value IS NOT NULL THEN json_extract_string(o, '$.group') END AS grp
  FROM uo
  WHERE value IS NULL OR (
    json_valid(value) AND json_type(j) = 'OBJECT'
    AND coalesce(list_bool_and(list_transform(json_extract(o, '$.*'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
    AND len(list_filter(json_keys(o), lambda k: k NOT IN ('id', 'name', 'group'))) = 0)
),
lr AS (SELECT DISTINCT * FROM user_lists),
lj AS (SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS j FROM lr WHERE key IS NOT NULL),
la AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j ELSE '[]' END AS a FROM lj),
lv AS (
  SELECT key, seq, ts, source_partition,
         CASE WHEN value IS NOT NULL THEN json_extract_string(a, '$[*]') END AS raw_ids,
         CASE WHEN value IS NOT NULL THEN list_filter(json_extract_string(a, '$[*]'), lambda x: x IS NOT NULL) END AS ids
  FROM la
  WHERE value IS NULL OR (
    json_valid(value) AND json_type(j) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(a, '$[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true))
),
lt AS (SELECT *, lag(ids) OVER (PARTITION BY key ORDER BY seq) AS stored FROM lv),
live_users AS (
  SELECT key, seq, user_id, name, grp FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM uv) WHERE rn = 1 AND value IS NOT NULL
),
flat AS (
  SELECT u.user_id, lt.key AS group_id, lt.seq, u.pos FROM lt,
         LATERAL (SELECT unnest(lt.ids) AS user_id, generate_subscripts(lt.ids, 1) AS pos) u
  WHERE lt.ids IS NOT NULL
  UNION ALL
  SELECT r.user_id, NULL AS group_id, lt.seq, 1000000000 AS pos FROM lt,
         LATERAL (SELECT unnest(list_filter(coalesce(lt.stored, []), lambda x: NOT list_contains(coalesce(lt.ids, []), x))) AS user_id) r
),
assigned AS (
  SELECT user_id, group_id, seq, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC, pos DESC) AS rn FROM flat)
  WHERE rn = 1 AND group_id IS NOT NULL
),
groups AS (
  SELECT a.group_id, u.key AS user_key, u.user_id, u.name,
         row_number() OVER (
           PARTITION BY a.group_id
           ORDER BY greatest(a.seq, u.seq), CASE WHEN a.seq >= u.seq THEN a.pos ELSE 0 END)::INTEGER AS position
  FROM assigned a JOIN live_users u ON a.user_id = u.key
),
assoc AS (
  SELECT DISTINCT l.key AS group_id, u.key AS user_key, u.user_id, u.name
  FROM (SELECT key, ids FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM lv) WHERE rn = 1) l,
       LATERAL (SELECT unnest(l.ids) AS id) e
  JOIN live_users u ON e.id = u.key
)
"""

CURRENT_USER_GROUPS_SQL = _APPLIED + "SELECT group_id, position, user_key, user_id, name FROM groups"

ASSOCIATION_GROUPS_SQL = _APPLIED + "SELECT group_id, user_key, user_id, name FROM assoc"

GROUP_SIZES_SQL = _APPLIED + "SELECT group_id, count(*)::BIGINT AS members FROM groups GROUP BY group_id"

LARGEST_GROUPS_SQL = _APPLIED + """
SELECT group_id, members, rank FROM (
  SELECT group_id, count(*)::BIGINT AS members, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
  FROM groups GROUP BY group_id)
WHERE rank <= 10
"""

UNGROUPED_USERS_SQL = _APPLIED + """
SELECT key AS user_key, user_id, name FROM live_users
WHERE key NOT IN (SELECT user_id FROM assigned)
"""

UNKNOWN_MEMBERS_SQL = _APPLIED + """
SELECT user_id, group_id FROM assigned WHERE user_id NOT IN (SELECT key FROM live_users)
"""

LOST_MEMBERS_SQL = _APPLIED + """
SELECT s.group_id, s.user_key, g.group_id AS current_group
FROM (SELECT group_id, user_key FROM assoc EXCEPT SELECT group_id, user_key FROM groups) s
LEFT JOIN groups g ON g.user_key = s.user_key
"""

MULTI_GROUP_USERS_SQL = _APPLIED + """
SELECT a.user_key, a.groups, g.group_id AS last_write_group
FROM (SELECT user_key, count(DISTINCT group_id)::BIGINT AS groups FROM assoc GROUP BY user_key HAVING count(DISTINCT group_id) > 1) a
LEFT JOIN groups g ON g.user_key = a.user_key
"""

LATEST_USERS_SQL = _APPLIED + "SELECT key, seq, user_id, name FROM live_users"

MERGED_USERS_SQL = _APPLIED + "SELECT key AS user_key, user_id, name, seq FROM live_users"

USER_VALUE_CHANGES_SQL = _APPLIED + """
SELECT key, seq, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old_value, value AS new_value FROM uv
"""

RETRACTING_FLAT_MAP_SQL = _APPLIED + """
, removals AS (
  SELECT lt.seq, lt.ts, r.user_id, r.i, lt.ids IS NULL AS is_delete,
         row_number() OVER (PARTITION BY lt.seq, r.user_id ORDER BY r.i) AS occurrence
  FROM lt, LATERAL (SELECT unnest(lt.stored) AS user_id, generate_subscripts(lt.stored, 1) AS i) r
  WHERE lt.stored IS NOT NULL AND (lt.ids IS NULL OR NOT list_contains(lt.ids, r.user_id))
),
rows_out AS (
  SELECT u.user_id, lt.key AS group_id, lt.seq, lt.ts, u.i AS ord FROM lt,
         LATERAL (SELECT unnest(lt.ids) AS user_id, generate_subscripts(lt.ids, 1) AS i) u
  WHERE lt.ids IS NOT NULL
  UNION ALL
  SELECT user_id, NULL, seq, ts, 1000000000 + i FROM removals WHERE is_delete OR occurrence = 1
)
SELECT user_id, group_id, seq, (row_number() OVER (PARTITION BY seq ORDER BY ord) - 1)::INTEGER AS pos,
       timezone('UTC', ts) AS ts
FROM rows_out
"""

CASCADE_DELETE_SQL = _APPLIED + """
SELECT lt.key AS group_id, lt.seq, (r.i - 1)::INTEGER AS pos, r.user_id FROM lt,
       LATERAL (SELECT unnest(lt.stored) AS user_id, generate_subscripts(lt.stored, 1) AS i) r
WHERE lt.ids IS NULL AND lt.stored IS NOT NULL
"""

REMOVED_KEYS_SQL = _APPLIED + """
SELECT DISTINCT lt.key AS group_id, lt.seq, r.user_id FROM lt,
       LATERAL (SELECT unnest(lt.stored) AS user_id) r
WHERE lt.ids IS NOT NULL AND lt.stored IS NOT NULL AND NOT list_contains(lt.ids, r.user_id)
"""

EXPLODED_MEMBERS_SQL = _APPLIED + """
SELECT lv.key AS group_id, lv.seq, (u.i - 1)::INTEGER AS pos, u.user_id FROM lv,
       LATERAL (SELECT unnest(lv.raw_ids) AS user_id, generate_subscripts(lv.raw_ids, 1) AS i) u
WHERE lv.raw_ids IS NOT NULL AND u.user_id IS NOT NULL
"""

ORDERING_HAZARDS_SQL = _APPLIED + """
SELECT e.user_id, count(DISTINCT lv.key)::BIGINT AS groups, count(DISTINCT lv.source_partition)::BIGINT AS partitions
FROM lv, LATERAL (SELECT unnest(lv.ids) AS user_id) e
WHERE lv.ids IS NOT NULL
GROUP BY e.user_id HAVING count(DISTINCT lv.key) > 1
"""

USER_JOIN_SQL = _APPLIED + """
SELECT u.key AS user_key, u.user_id, u.name, a.value AS group_id
FROM live_users u JOIN (
  SELECT key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM group_assignments) WHERE key IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL) a ON a.key = u.key
"""

COMPACTED_USER_LOG_SQL = """
SELECT key, seq, timezone('UTC', ts) AS ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM user_records) WHERE key IS NOT NULL)
WHERE rn = 1
"""

REAL_USER_CHANGES_SQL = """
SELECT key, seq, value FROM (
  SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev
  FROM (SELECT DISTINCT * FROM user_records) WHERE key IS NOT NULL)
WHERE prev IS DISTINCT FROM value
"""

COMMIT_INTERVAL_UPDATES_SQL = """
SELECT key, window_start, seq, value FROM (
  SELECT key, seq, value, date_trunc('second', timezone('UTC', ts)) AS window_start,
         row_number() OVER (PARTITION BY key, date_trunc('second', timezone('UTC', ts)) ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM user_records) WHERE key IS NOT NULL)
WHERE rn = 1
"""

LOG_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS log, count(*)::BIGINT AS records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS deletes, "
    f"count(DISTINCT seq)::BIGINT AS distinct_records FROM {t}"
    for t in ("user_lists", "user_records", "group_assignments", "grouped_users", "published_groups")
)

PARTITION_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS log, source_partition, count(*)::BIGINT AS records, count(DISTINCT key)::BIGINT AS keys, "
    f"coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes FROM {t} GROUP BY source_partition"
    for t in ("user_lists", "user_records", "group_assignments", "grouped_users", "published_groups")
)

HOT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS log, key, records, (records / total)::DOUBLE AS share FROM (
      SELECT key, count(*)::BIGINT AS records, sum(count(*)) OVER () AS total
      FROM (SELECT DISTINCT * FROM {t}) WHERE key IS NOT NULL GROUP BY key)
    WHERE records >= 0.01 * total"""
    for t in ("user_lists", "user_records", "group_assignments", "grouped_users", "published_groups")
)

TIMESTAMP_REGRESSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS log, key, seq, timezone('UTC', ts) AS ts, timezone('UTC', prior) AS prior_max_ts FROM (
      SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT DISTINCT * FROM {t}) WHERE key IS NOT NULL)
    WHERE ts < prior"""
    for t in ("user_lists", "user_records", "group_assignments", "grouped_users")
)

OVERSIZED_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS log, key, seq, strlen(value)::BIGINT AS value_bytes
    FROM {t} WHERE strlen(value) > 1048576"""
    for t in ("user_lists", "published_groups")
)

REDELIVERY_FREE_LOGS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS log, seq, key, value, timezone('UTC', ts) AS ts FROM {t}"
    for t in ("user_lists", "user_records", "group_assignments", "grouped_users")
)

TOMBSTONE_SPLIT_SQL = """
SELECT DISTINCT seq, key, CASE WHEN value IS NULL THEN 'delete' ELSE 'upsert' END AS kind FROM user_records
"""

PAYLOAD_KEY_MISMATCH_SQL = _APPLIED + """
SELECT key, seq, user_id FROM uv WHERE value IS NOT NULL AND user_id IS DISTINCT FROM key
"""

PUBLISHED_TABLE_SQL = """
SELECT key, value, seq, timezone('UTC', batch_ts) AS batch_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_ts DESC, seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM published_groups))
WHERE rn = 1 AND value IS NOT NULL
"""

KEYED_TEXT_IMPORT_SQL = """
SELECT regexp_extract(file_name, 'import/([^/]+)/', 1) AS topic,
       row_number() OVER (PARTITION BY regexp_extract(file_name, 'import/([^/]+)/', 1) ORDER BY file_name, line_no)::BIGINT AS seq,
       substr(line, 1, strpos(line, '|') - 1) AS key, substr(line, strpos(line, '|') + 1) AS value, file_name, line_no
FROM keyed_lines WHERE strpos(line, '|') > 0
"""

DAILY_CHURN_SQL = _APPLIED + """
SELECT key AS group_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*)::BIGINT AS records,
       sum(len(list_filter(list_distinct(coalesce(ids, [])), lambda x: NOT list_contains(coalesce(stored, []), x))))::BIGINT AS added,
       sum(len(list_filter(list_distinct(coalesce(stored, [])), lambda x: NOT list_contains(coalesce(ids, []), x))))::BIGINT AS removed
FROM lt GROUP BY ALL
"""
