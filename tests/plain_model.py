"""A plain-Python statement of what the jobs compute, used as a brute-force check.

It reads messages one by one and applies the rules with simple loops; the tests
compare Spark's results with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

from auditlens.functions.aliases import BASE_KEYS, FIELD_ALIASES, OPERATION_KEYS, ACT_KEYS, OPTIONAL_KEYS

UTC = dt.timezone.utc


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _first(obj, keys):
    if not isinstance(obj, dict):
        return None
    for k in keys:
        v = _text(obj.get(k))
        if v is not None and v != "":
            return v
    return None


def _as_object(text):
    if text is None:
        return None
    try:
        o = json.loads(text)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def parse(value):
    """Parsed fields of one message, or None when it is not a JSON object."""
    root = _as_object(value) if value else None
    if root is None:
        return None
    parents = {"root": root}
    parents["base"] = _as_object(_first(root, BASE_KEYS))
    op = _as_object(_first(root, OPERATION_KEYS))
    parents["operation"] = op
    parents["act"] = _as_object(_first(op, ACT_KEYS)) if op else None
    parents["optional"] = _as_object(_first(root, OPTIONAL_KEYS))
    nested = _as_object(_first(op, OPTIONAL_KEYS)) if op else None
    rec = {}
    for name, (parent, keys) in FIELD_ALIASES.items():
        v = _first(parents[parent], keys) or ""
        if name in ("original_cmd", "target_userid", "target_roleids"):
            v = v.replace("!*!", '"')
        rec[name] = v
    for name in ("data_class", "table_name", "database_name", "field_name"):
        rec["access_" + name] = (_first(nested, FIELD_ALIASES[name][1]) or "") if nested is not None else rec[name]
    info = rec["infotype"].lower()
    act = rec["opra_type"]
    rec["is_login"] = info == "loadlog" or act in ("login", "logout", "authenticate")
    rec["is_auth"] = info in ("authlog", "hueauthlog") or act in ("add", "del", "update")
    rec["is_access"] = info in ("sensitivelog", "apilog") or act in (
        "insert", "select", "update", "delete", "delect", "other", "export")
    ts = rec["timestamp"]
    rec["raw_timestamp"] = ts
    if 10 <= len(ts) <= 12:
        ts = ts + "0" * (13 - len(ts))
    rec["timestamp"] = ts
    rec["ts_ms"] = int(ts) if re.fullmatch(r"[0-9]{1,18}", ts) else None
    raw = rec["raw_user_id"]
    if ":" in raw:
        u, s = raw.split(":", 1)
    elif "," in raw:
        u, s = raw.split(",", 1)
    else:
        u, s = raw, ""
    rec["user_id"], rec["send_to"] = u, s
    for name in ("data_class", "table_name", "database_name", "field_name"):
        rec["event_" + name] = rec["access_" + name] if rec["is_access"] else rec[name]
    return rec


def _int_text(t):
    return t == "" or re.fullmatch(r"\s*[+-]?[0-9]+\s*", t) is not None


def reject_reason(rec, arrival_ms=None):
    if rec is None:
        return "not_json"
    if not re.fullmatch(r"[0-9]{13}", rec["timestamp"]):
        return "bad_time"
    if arrival_ms is not None and rec["ts_ms"] > arrival_ms + 86_400_000:
        return "bad_time"
    if not _int_text(rec["event_data_class"]) or not _int_text(rec["affect"]):
        return "bad_number"
    return None


def accepted_events(feed_rows):
    """feed_rows: iterable of (msg_id, arrival_time datetime, value). One dict per accepted msg_id."""
    out = {}
    for msg_id, arrival, value in feed_rows:
        if msg_id in out:
            continue
        rec = parse(value)
        arrival_ms = int(arrival.replace(tzinfo=UTC).timestamp() * 1000) if arrival is not None else None
        if reject_reason(rec, arrival_ms) is None:
            rec["msg_id"] = msg_id
            rec["tag"] = rec["timestamp"] + "_" + rec["interface_no"]
            out[msg_id] = rec
    return list(out.values())


def counters(rows, *, hit, kind, window_ms=None, period=None, policy=None, threshold=None):
    """Brute-force counts and incident tags. rows: dicts with user_id, ts_ms, msg_id, tag.

    Returns {msg_id: (count, tag_or_None)}.
    """
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["user_id"]].append(r)
    result = {}
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r["ts_ms"], r["msg_id"]))
        counts = []
        for i, r in enumerate(rs):
            h = hit(r)
            if not h:
                counts.append(0)
                continue
            t = r["ts_ms"]
            if kind == "trailing":
                c = sum(1 for q in rs[: i + 1] if hit(q) and q["ts_ms"] > t - window_ms)
            elif kind == "streak":
                c = 0
                for q in reversed(rs[: i + 1]):
                    if not hit(q):
                        break
                    if q["ts_ms"] > t - window_ms:
                        c += 1
                c = min(c, sum(1 for q in rs[: i + 1] if hit(q) and q["ts_ms"] > t - window_ms))
            elif kind == "period":
                c = sum(1 for q in rs[: i + 1] if hit(q) and period(q) == period(r))
            counts.append(c)
        tag = rs[0]["tag"]
        for i, r in enumerate(rs):
            m = r["ts_ms"] // 60000
            if i > 0:
                pm = rs[i - 1]["ts_ms"] // 60000
                if m != pm:
                    idx = [j for j in range(i) if rs[j]["ts_ms"] // 60000 == pm and hit(rs[j])]
                    if policy == "threshold":
                        ok = bool(idx) and counts[idx[-1]] >= threshold
                    else:
                        ok = (not idx) or (m - pm >= 2)
                    if ok:
                        tag = rs[i - 1]["tag"]
            result[r["msg_id"]] = (counts[i], tag if hit(r) else "")
    return result
