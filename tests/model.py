"""A small sequential model of the changelog semantics, in plain Python.

It applies records one at a time in ``seq`` order, exactly as the rules are
stated, with dictionaries for state.  Tests compare the Spark jobs with it on
small tables.  It is deliberately naive: no windows, no joins, no buckets.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

USER_FIELDS = {"id", "name", "group"}


def _naive_utc(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def load(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in rows]


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_doc(value: str):
    """(ok, document) for text that is exactly one JSON document."""
    try:
        return True, json.loads(value, object_pairs_hook=_no_dupes, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def user_reason(value):
    if value is None:
        return None
    if value == "":
        return "empty"
    ok, doc = parse_doc(value)
    if not ok:
        return "not_json"
    if not isinstance(doc, dict) or any(not (v is None or isinstance(v, str)) for v in doc.values()):
        return "wrong_shape"
    if any(k not in USER_FIELDS for k in doc):
        return "unknown_field"
    return None


def list_reason(value):
    if value is None:
        return None
    if value == "":
        return "empty"
    ok, doc = parse_doc(value)
    if not ok:
        return "not_json"
    if not isinstance(doc, list) or any(not (v is None or isinstance(v, str)) for v in doc):
        return "wrong_shape"
    return None


def decode_user(value):
    """(valid, struct or None)."""
    if user_reason(value) is not None:
        return False, None
    if value is None:
        return True, None
    doc = json.loads(value)
    return True, (doc.get("id"), doc.get("name"), doc.get("group"))


def decode_list(value):
    if list_reason(value) is not None:
        return False, None
    if value is None:
        return True, None
    return True, json.loads(value)


def applied(rows, decode):
    """Distinct records with a key and an applicable value, in seq order: (row, decoded)."""
    out = []
    for r in sorted(distinct(rows), key=lambda r: r["seq"]):
        if r["key"] is None:
            continue
        ok, dec = decode(r["value"])
        if ok:
            out.append((r, dec))
    return out


# --- flat-map family -------------------------------------------------------


def retracting_flat_map(lists):
    stored, out = {}, []
    for r, ids in applied(lists, decode_list):
        g, prev = r["key"], stored.get(r["key"])
        rows = []
        if ids is None:
            if prev is not None:
                rows = [(u, None) for u in prev]
                del stored[g]
        else:
            new = [u for u in ids if u is not None]
            rows = [(u, g) for u in new]
            seen = set()
            for u in prev or []:
                if u not in new and u not in seen:
                    seen.add(u)
                    rows.append((u, None))
            stored[g] = new
        out += [(u, gg, r["seq"], i, r["ts"]) for i, (u, gg) in enumerate(rows)]
    return out


def removed_keys(lists):
    stored, out = {}, []
    for r, ids in applied(lists, decode_list):
        g = r["key"]
        if ids is None:
            stored.pop(g, None)
            continue
        new = [u for u in ids if u is not None]
        seen = set()
        for u in stored.get(g) or []:
            if u not in new and u not in seen:
                seen.add(u)
                out.append((g, r["seq"], u))
        stored[g] = new
    return out


def cascade_delete(lists):
    stored, out = {}, []
    for r, ids in applied(lists, decode_list):
        g = r["key"]
        if ids is None:
            for i, u in enumerate(stored.pop(g, None) or []):
                out.append((g, r["seq"], i, u))
        else:
            stored[g] = [u for u in ids if u is not None]
    return out


def association_flat_map(lists):
    stored, out = {}, []
    for r, ids in applied(lists, decode_list):
        g = r["key"]
        prev = stored.get(g, set())
        new = set() if ids is None else {u for u in ids if u is not None}
        out += [(g, u, r["seq"], True) for u in new]
        out += [(g, u, r["seq"], False) for u in prev - new]
        if ids is None:
            stored.pop(g, None)
        else:
            stored[g] = new
    return out


def explode_members(lists):
    out = []
    for r, ids in applied(lists, decode_list):
        for i, u in enumerate(ids or []):
            if u is not None:
                out.append((r["key"], r["seq"], i, u))
    return out


def membership_intervals(lists):
    group, start, out = {}, {}, []
    for u, g, seq, _pos, _ts in retracting_flat_map(lists):
        if group.get(u) == g:
            continue
        if group.get(u) is not None:
            out.append((u, group[u], start[u], seq))
        group[u], start[u] = g, seq
    out += [(u, g, start[u], None) for u, g in group.items() if g is not None]
    return out


# --- tables ----------------------------------------------------------------


def latest_users(users):
    state = {}
    for r, dec in applied(users, decode_user):
        state[r["key"]] = (r["seq"], dec)
    return {k: v for k, v in state.items() if v[1] is not None}


def latest_by_key(users):
    return [(k, s, d[0], d[1]) for k, (s, d) in latest_users(users).items()]


def table_changes(users):
    prev, out = {}, []
    for r, _dec in applied(users, decode_user):
        out.append((r["key"], r["seq"], prev.get(r["key"]), r["value"]))
        prev[r["key"]] = r["value"]
    return out


def drop_noop_updates(users):
    prev, out = {}, []
    for r in sorted(distinct(users), key=lambda r: r["seq"]):
        if r["key"] is None:
            continue
        if r["value"] != prev.get(r["key"]):
            out.append((r["key"], r["seq"], r["value"]))
        prev[r["key"]] = r["value"]
    return out


def snapshot(lists, users, max_seq=None):
    """Last-write groups: (group_id, position, user_key, user_id, name)."""
    if max_seq is not None:
        lists = [r for r in lists if r["seq"] <= max_seq]
        users = [r for r in users if r["seq"] <= max_seq]
    assign = {}
    for u, g, seq, pos, _ts in retracting_flat_map(lists):
        assign[u] = (g, seq, pos)
    live = latest_users(users)
    members = defaultdict(list)
    for u, (g, seq, pos) in assign.items():
        if g is None or u not in live:
            continue
        useq, dec = live[u]
        order = (seq, pos) if seq >= useq else (useq, 0)
        members[g].append((order, u, dec))
    out = []
    for g, ms in members.items():
        for i, (_o, u, dec) in enumerate(sorted(ms)):
            out.append((g, i + 1, u, dec[0], dec[1]))
    return out


def association(lists, users):
    latest = {}
    for r, ids in applied(lists, decode_list):
        latest[r["key"]] = ids
    live = latest_users(users)
    out = set()
    for g, ids in latest.items():
        for u in set(ids or []):
            if u is not None and u in live:
                out.add((g, u, live[u][1][0], live[u][1][1]))
    return sorted(out)


def table_join_changelog(users, assignments):
    events = [(r["seq"], "u", r, dec) for r, dec in applied(users, decode_user)]
    events += [(r["seq"], "a", r, r["value"]) for r in distinct(assignments) if r["key"] is not None]
    ustate, astate, out = {}, {}, []
    for seq, side, r, val in sorted(events, key=lambda e: e[0]):
        k = r["key"]
        if side == "u":
            if astate.get(k) is not None:
                out.append((k, seq, val is None, *((val[0], val[1], astate[k]) if val else (None, None, None))))
            ustate[k] = val
        else:
            if ustate.get(k) is not None:
                u = ustate[k]
                out.append((k, seq, val is None, *((u[0], u[1], val) if val is not None else (None, None, None))))
            astate[k] = val
    return out


def foreign_key_join_changelog(lists, users):
    events = [(seq, "a", (g, u, present)) for g, u, seq, present in association_flat_map(lists)]
    events += [(r["seq"], "u", (r["key"], dec)) for r, dec in applied(users, decode_user)]
    present = defaultdict(set)  # user -> groups
    ustate, out = {}, []
    for seq, side, ev in sorted(events, key=lambda e: e[0]):
        if side == "a":
            g, u, p = ev
            if ustate.get(u) is not None:
                d = ustate[u]
                out.append((g, u, seq, not p, d[0] if p else None, d[1] if p else None))
            (present[u].add if p else present[u].discard)(g)
        else:
            k, dec = ev
            for g in present[k]:
                out.append((g, k, seq, dec is None, dec[0] if dec else None, dec[1] if dec else None))
            ustate[k] = dec
    return out


def rekey_by_group(grouped):
    prev, out = {}, []
    for r, dec in applied(grouped, decode_user):
        k, p = r["key"], prev.get(r["key"])
        g0 = p[2] if p else None
        g1 = dec[2] if dec else None
        if g0 is not None and g0 != g1:
            out.append((g0, k, r["seq"], 0, "retract", p[0], p[1]))
        if g1 is not None:
            out.append((g1, k, r["seq"], 1, "add", dec[0], dec[1]))
        prev[k] = dec
    return out


def retracting_aggregate(grouped):
    groups = defaultdict(dict)  # group -> member key -> (seq, struct)
    out = []
    for g, k, seq, pos, kind, uid, name in rekey_by_group(grouped):
        if kind == "retract":
            groups[g].pop(k, None)
        else:
            groups[g][k] = (seq, (uid, name, g))
        ms = [m for _s, m in sorted(groups[g].values())]
        out.append((g, seq, pos, ms or None))
    return out


def empty_group_tombstones(grouped):
    return sorted({(g, seq) for g, seq, pos, ms in retracting_aggregate(grouped) if ms is None})


def collect_members(grouped):
    live = latest_users(grouped)
    per = defaultdict(list)
    for k, (seq, dec) in live.items():
        if dec[2] is not None:
            per[dec[2]].append((seq, k, dec))
    out = []
    for g, ms in per.items():
        for i, (_s, k, dec) in enumerate(sorted(ms)):
            out.append((g, i + 1, k, dec[0], dec[1]))
    return out


def validate(name, rows):
    out = []
    for r in distinct(rows):
        if r["key"] is None:
            reason = "null_key"
        elif name == "group_assignments":
            reason = "empty" if r["value"] == "" else None
        elif name == "user_lists":
            reason = list_reason(r["value"])
        else:
            reason = user_reason(r["value"])
        if reason:
            out.append((name, r["seq"], r["key"], reason))
    return out


def import_keyed_text(lines):
    out, counters = [], defaultdict(int)
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        line = r["line"]
        if line is None or "|" not in line:
            continue
        topic = r["file_name"].split("import/", 1)[1].split("/", 1)[0]
        counters[topic] += 1
        key, value = line.split("|", 1)
        out.append((topic, counters[topic], key, value, r["file_name"], r["line_no"]))
    return out
