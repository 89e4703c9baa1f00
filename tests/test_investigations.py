"""Investigation queries against plain loops over a table with repeated and malformed rows."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditlens.plans import jobs

HOUR, DAY = 3_600_000, 86_400_000
FIELDS = ["user_id", "raw_user_id", "has_user", "ts_ms", "event_time", "result", "interface_no", "ip", "opra_type", "local_hour",
          "is_login_family", "is_auth_family", "is_access_family", "target_userid", "target_roleids", "event_table_name",
          "event_database_name", "data_class_num", "affect_num"]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def events(spark, odd):
    """Accepted events of the feed, one per message."""
    rows = jobs.feed_events(spark, odd).select("msg_id", *FIELDS).collect()
    return list({row.msg_id: row for row in rows}.values())


def history(spark, odd, cells_arrive):
    return jobs._history(spark, odd, cells_arrive).select(*FIELDS).collect()


def test_login_after_failures(spark, odd, events):
    users = defaultdict(list)
    for e in events:
        if e.is_login_family and e.has_user:
            users[e.user_id].append(e)
    expected = set()
    for own in users.values():
        failed = []
        for e in sorted(own, key=lambda e: (e.ts_ms, e.msg_id)):
            if e.result == "fail":
                failed.append(e)
            elif e.result == "success":
                recent = [f.event_time for f in failed if f.ts_ms > e.ts_ms - HOUR]
                if len(recent) > 2:
                    expected.add((e.msg_id, len(recent), min(recent)))
                failed = []
    found = jobs.login_after_failures(spark, odd, threshold=2).collect()
    assert expected and {(r.msg_id, r.failures, r.first_failure) for r in found} == expected and len(found) == len(expected)


def test_dormant_account_login(spark, odd, events):
    active = defaultdict(set)
    for e in history(spark, odd, False):
        if e.is_login_family or e.is_auth_family or e.is_access_family:
            active[e.user_id].add((e.ts_ms, e.event_time))
    expected = {}
    for e in events:
        if e.is_login_family and e.user_id:
            last = max((a for a in active[e.user_id] if a[0] < e.ts_ms), default=(None, None))
            if last[0] is None or last[0] < e.ts_ms - 5 * DAY:
                expected[e.msg_id] = last[1]
    found = jobs.dormant_account_login(spark, odd, days=5).collect()
    assert {r.msg_id: r.last_activity for r in found} == expected and len(found) == len(expected)
    assert any(expected.values()) and None in expected.values()


def roles_of(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return [text]
    return [role for role in parsed if isinstance(role, str)] if isinstance(parsed, list) else [text]


def test_role_holdings(spark, odd):
    latest = {}
    for e in history(spark, odd, True):
        if e.is_auth_family and e.opra_type in ("add", "del") and e.target_userid:
            for role in filter(None, roles_of(e.target_roleids)):
                key = (e.target_userid, role)
                # The later event wins, then a revocation, then the least name.
                rank = (e.ts_ms, e.opra_type == "del", [-byte for byte in e.user_id.encode()] + [1])
                latest[key] = max(latest.get(key, (rank, e.event_time, e.user_id)), (rank, e.event_time, e.user_id))
    expected = {(*key, when, who) for key, (rank, when, who) in latest.items() if not rank[1]}
    found = [tuple(r) for r in jobs.role_holdings(spark, odd).collect()]
    assert expected and set(found) == expected and len(found) == len(expected)


def test_privileged_grant_outside_hours(spark, odd, events):
    watched = {str(x) for r in spark.read.parquet(f"{odd}/watchlist.parquet").collect() for x in (r.username, r.user_id) if x is not None}
    roles = {role for e in events for role in roles_of(e.target_roleids or "")}
    expected = {e.msg_id for e in events if e.is_auth_family and e.has_user and e.opra_type == "add" and not 9 <= e.local_hour < 18
                and e.raw_user_id in watched and set(roles_of(e.target_roleids)) & roles}
    found = [r.msg_id for r in jobs.privileged_grant_outside_hours(spark, odd, admin_roles=sorted(roles)).collect()]
    assert expected and sorted(found) == sorted(expected)


def test_table_access_review(spark, odd, events):
    staff = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/staff_directory.parquet").collect():
        staff[r.username].add(r.hr_status)
    groups = defaultdict(list)
    for e in events:
        if e.is_access_family and e.event_table_name and e.user_id:
            groups[e.event_database_name, e.event_table_name, e.user_id].append(e)
    expected = set()
    for key, own in groups.items():
        reads = [e.affect_num for e in own if e.opra_type in ("select", "export")]
        status = staff.get(key[2])
        expected.add((*key, min((e.data_class_num for e in own if e.data_class_num > 0), default=0), len(reads), sum(reads),
                      sum(e.opra_type in ("insert", "update", "delete", "delect") for e in own), max(e.event_time for e in own),
                      "unknown" if status is None else "active" if "A" in status else "inactive"))
    found = jobs.table_access_review(spark, odd)
    assert expected and set(map(tuple, found.collect())) == expected
    assert found.where(F.col("table_name") == "").count() == 0
