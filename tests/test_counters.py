"""Per-account counters and incident tags against a brute-force loop, and boundary cases."""

import datetime as dt
import os

import plain_model as M
import pytest
from helpers import T0, feed, message

from auditlens.operators import access_rules as D
from auditlens.operators import login_rules as L
from auditlens.operators import normalize as N

LATE_ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    feed_df = spark.read.parquet(os.path.join(data_root, "odd", "audit_feed.parquet"))
    rows = [(r["msg_id"], r["arrival_time"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["value"])
            for r in feed_df.select("msg_id", "arrival_time", "value").collect()]
    events = N.typed_events(N.parse_messages(feed_df))
    return events, M.accepted_events(rows)


def _login(r):
    return r["is_login"] and r["raw_user_id"] != ""


def _fail(r):
    return r["result"] == "fail"


CASES = {
    "burst": (lambda ev, b: L.login_failure_burst(ev, bucket_ms=b), _login, _fail, "trailing", "login_count", 8,
              dict(window_ms=300_000, policy="threshold")),
    "hourly": (lambda ev, b: L.hourly_login_failures(ev, bucket_ms=b), _login, _fail, "trailing",
               "login_fail_count", 8, dict(window_ms=3_600_000, policy="threshold")),
    "daily": (lambda ev, b: L.daily_login_failures(ev, bucket_ms=b), _login, _fail, "period", "login_fail_count", 10,
              dict(period=lambda r: r["ts_ms"] // 86_400_000, policy="threshold")),
    "streak": (lambda ev, b: L.consecutive_login_failures(ev, bucket_ms=b), _login, _fail, "streak",
               "login_fail_count", 5, dict(window_ms=300_000, policy="streak")),
    "reads": (lambda ev, b: D.excessive_reads(ev, threshold=2, bucket_ms=b),
              lambda r: r["is_access"] and r["infotype"].lower() == "sensitivelog" and r["opra_type"] == "select"
              and r["raw_user_id"] != "", lambda r: True, "period", "influen_num", 2,
              dict(period=lambda r: (r["ts_ms"] - 18 * 3_600_000) // 86_400_000, policy="threshold")),
    "inserts": (lambda ev, b: D.insert_burst(ev, threshold=3, bucket_ms=b),
                lambda r: r["is_access"] and r["infotype"].lower() == "sensitivelog" and r["opra_type"] == "insert"
                and r["raw_user_id"] != "", lambda r: True, "trailing", "influen_num", 3,
                dict(window_ms=600_000, policy="threshold")),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("bucket_ms", [60_000, 86_400_000])
def test_counter_matches_brute_force(odd, name, bucket_ms):
    events, plain = odd
    build, scope, hit, kind, count_col, threshold, kw = CASES[name]
    got = {r["msg_id"]: r for r in build(events, bucket_ms).collect()}
    expected = M.counters([r for r in plain if scope(r)], hit=hit, kind=kind, threshold=threshold, **kw)
    assert set(got) == set(expected)
    for msg_id, (count, tag) in expected.items():
        row = got[msg_id]
        assert (row[count_col], row["abnormal_tag"], row["isViolations"]) == (count, tag, int(count > threshold))


def _run(spark, rule, specs, **kw):
    values = [message(user=u, ts=T0 + off, result=res, interface="vpn", logid=str(i))
              for i, (u, off, res) in enumerate(specs)]
    events = N.typed_events(N.parse_messages(feed(spark, values, arrival=LATE_ARRIVAL)))
    return [r for r in sorted(rule(events, **kw).collect(), key=lambda r: r["msg_id"])]


def test_ninth_quick_failure_is_flagged(spark):
    rows = _run(spark, L.hourly_login_failures, [("u", i * 1000, "fail") for i in range(9)])
    assert [r["login_fail_count"] for r in rows] == list(range(1, 10))
    assert [r["isViolations"] for r in rows] == [0] * 8 + [1]


def test_success_gives_zero_and_does_not_reset_window(spark):
    rows = _run(spark, L.hourly_login_failures, [("u", 0, "fail"), ("u", 1000, "success"), ("u", 2000, "fail")])
    assert [r["login_fail_count"] for r in rows] == [1, 0, 2]
    assert rows[1]["abnormal_tag"] == ""


def test_streak_resets_on_success(spark):
    rows = _run(spark, L.consecutive_login_failures,
                [("u", 0, "fail"), ("u", 1000, "fail"), ("u", 2000, "success"), ("u", 3000, "fail")])
    assert [r["login_fail_count"] for r in rows] == [1, 2, 0, 1]


def test_window_edge_is_exclusive(spark):
    rows = _run(spark, L.login_failure_burst, [("u", 0, "fail"), ("u", 300_000, "fail")])
    assert [r["login_count"] for r in rows] == [1, 1]


def test_same_millisecond_failures_both_counted(spark):
    rows = _run(spark, L.hourly_login_failures, [("u", 5, "fail"), ("u", 5, "fail")])
    assert [r["login_fail_count"] for r in rows] == [1, 2]


def test_incident_tag_moves_after_a_minute_at_threshold(spark):
    specs = [("u", i * 1000, "fail") for i in range(8)] + [("u", 60_000 + 5_000, "fail")]
    rows = _run(spark, L.hourly_login_failures, specs)
    first_tag = rows[0]["timestamp"] + "_vpn"
    eighth_tag = rows[7]["timestamp"] + "_vpn"
    assert [r["abnormal_tag"] for r in rows[:8]] == [first_tag] * 8
    assert rows[8]["abnormal_tag"] == eighth_tag


def test_daily_count_restarts_at_midnight(spark):
    midnight = (T0 // 86_400_000 + 1) * 86_400_000 - T0
    rows = _run(spark, L.daily_login_failures, [("u", midnight - 1000, "fail"), ("u", midnight, "fail")])
    assert [r["login_fail_count"] for r in rows] == [1, 1]


def test_attempt_rate_counts_every_login(spark):
    rows = _run(spark, L.login_attempt_rate, [("u", i * 1000, "success") for i in range(9)])
    assert [r["login_count"] for r in rows] == list(range(1, 10))
    assert rows[8]["isViolations"] == 1 and rows[8]["abnormal_tag"] == rows[8]["timestamp"] + "_vpn"
