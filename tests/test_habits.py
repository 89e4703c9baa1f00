"""Unusual activity, shared addresses, changes outside working hours and very large numbers."""

import datetime as dt
import os
import random
from collections import defaultdict

import plain_model as P
from helpers import T0, feed, message
from pyspark.sql import functions as F

from auditlens.operators import access_rules as D
from auditlens.operators import habits
from auditlens.operators import normalize as N
from auditlens.operators.addresses import shared_addresses
from auditlens.plans import jobs, streams


def test_planted_odd_activities_lead(spark):
    """Made-up accounts with regular habits, one of them very busy; three of their new activities break these habits."""
    draw = random.Random(3)
    day = lambda k: dt.date(2026, 10, 1) + dt.timedelta(days=k)
    row = lambda user, k, hour, host, action, table, n=1: (user, day(k), str(hour), host, action, table, n, dt.datetime(2026, 10, 1))
    usual = lambda user, k, n=1: row(f"u{user}", k, 9 + (user + draw.randrange(3)) % 8, f"pc{user}", draw.choice(["select", "login"]), f"t{user % 5}", n)
    past = [usual(user, k) for user in range(30) for k in range(20)] + [usual(99, k, 100_000) for k in range(20)]
    odd = [row("u3", 20, 3, "pc3", "delete", "t1"), row("u99", 20, 2, "pc7", "select", "t4"), row("u8", 21, 9, "pc1", "export", "t2")]
    new = [usual(user, k) for user in [*range(30), 99] for k in (20, 21)] + odd
    schema = "user_id string, day date, hour string, host string, action string, `table` string, events long, first_time timestamp"
    found = habits.unusual_activities(spark.createDataFrame(past, schema), spark.createDataFrame(new, schema), most=5).collect()
    ranks = {(r.user_id, r.day, r.action): r["rank"] for r in found}
    assert len(found) == 10
    assert {ranks["u3", day(20), "delete"], ranks["u99", day(20), "select"]} == {1, 2} and ranks["u8", day(21), "export"] == 1


def test_ranking_covers_the_last_days(spark, small_dir):
    rows = jobs.unusual_activity_ranking(spark, small_dir, days=3, most=4).collect()
    assert len({r.day for r in rows}) == 3 and max(r["rank"] for r in rows) == 4


def test_shared_addresses_equal_a_plain_loop(spark):
    draw, hour = random.Random(4), 3_600_000
    start = T0 // (24 * hour) * 24 * hour
    logins = {(draw.choice(["a", "a", "b", "c"]), f"u{draw.randrange(12)}", start + draw.randrange(600) * 300_000): draw.random() < 0.2 for _ in range(900)}
    expected = {}
    for (ip, _, t) in sorted(logins, key=lambda row: row[2]):
        inside = {(user, ok) for (other, user, s), ok in logins.items() if other == ip and t - hour < s <= t}
        accounts, day = len({user for user, _ in inside}), dt.datetime.fromtimestamp(t / 1000, P.UTC).date()
        if accounts > 4 and accounts > expected.get((ip, day), (0,))[0]:
            expected[ip, day] = accounts, t, len({user for user, ok in inside if ok})
    table = spark.createDataFrame([(*key, ok) for key, ok in logins.items()], "ip string, user_id string, ts_ms long, succeeded boolean")
    found = shared_addresses(table, threshold=4).withColumn("peak_time", F.unix_millis("peak_time")).collect()
    assert {(r.ip, r.day): tuple(r)[2:] for r in found} == expected and len(expected) > 3


def test_authorization_outside_working_hours(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "audit_feed.parquet")).select("msg_id", "arrival_time", "value").collect()
    expected = {}
    for e in P.accepted_events(rows):
        if e["is_auth"] and e["raw_user_id"]:
            late = not 9 <= dt.datetime.fromtimestamp(e["ts_ms"] / 1000, P.UTC).hour < 18
            expected[e["msg_id"]] = (int(late), e["tag"] if late else "", e["user_id"], e["send_to"])
    found = {r.msg_id: (r.isViolations, r.abnormal_tag, r.user_id, r.send_to) for r in jobs.off_hours_authorization(spark, small_dir).collect()}
    assert found == expected
    # The audit gives the same totals, also from a stream that the caller opened.
    messages = streams.feed_stream(spark, os.path.join(small_dir, "audit_feed.parquet"))
    totals = streams.authorization_audit(spark, small_dir, messages=messages).collect()
    assert [tuple(r) for r in totals] == [("off_hours_authorization", len(expected), sum(row[0] for row in expected.values()))]


def test_sums_of_very_large_numbers(spark):
    """Two made-up messages that each claim more rows than fit in 64 bits."""
    values = [message(infotype="sensitivelog", action="select", act__affect="9" * 25, optional__tablename="t", logid=str(k)) for k in range(2)]
    events = N.typed_events(N.parse_messages(feed(spark, values)))
    totals: dict = defaultdict(set)
    for row in D.read_volume_by_period(events).collect():
        totals[row.period].add((row.reads, row.rows_read))
    assert dict(totals) == {period: {(2, 2**63 - 1)} for period in ("day", "week", "month")}
