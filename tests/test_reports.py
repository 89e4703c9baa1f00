"""Reports compared with plain loops over small feeds."""

import datetime as dt
from collections import Counter, defaultdict

from helpers import T0, feed, message

from auditlens.operators import normalize as N
from auditlens.operators import reports as R
from auditlens.sources.tables import scan_archive

LATE_ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def _events(spark, values, arrival=LATE_ARRIVAL):
    return N.typed_events(N.parse_messages(feed(spark, values, arrival)))


def test_grant_revoke_pairs(spark):
    H = 3_600_000
    specs = [("add", 0, "t1", "[r]"), ("del", 0, "t1", "[r]"), ("del", H, "t1", "[r]"), ("del", 2 * H, "t1", "[r]"),
             ("add", 30 * H, "t1", "[r]"), ("del", 55 * H, "t1", "[r]"), ("add", H, "t2", "[r]"),
             ("add", 5 * H, "t1", "[r]"), ("add", 40 * H, "t1", "[r]")]
    values = [message(infotype="authlog", action=a, ts=T0 + off, act__targetUserId=t, act__targetRoleIds=r)
              for a, off, t, r in specs]
    got = {r["grant_msg_id"]: (r["revoke_msg_id"], r["seconds_open"])
           for r in R.grant_revoke_pairs(_events(spark, values)).collect()}
    assert got == {1: (3, 3600.0), 5: (None, None), 7: (None, None), 8: (None, None), 9: (6, 15 * 3600.0)}


def test_late_message_report_matches_loop(spark, data_root):
    import os

    feed_df = spark.read.parquet(os.path.join(data_root, "sf0.001", "audit_feed.parquet"))
    events = N.typed_events(N.parse_messages(feed_df))
    got = {(r["interface_no"], r["day"]): (r["messages"], r["late"]) for r in
           R.late_message_report(events, lateness_ms=3_600_000, bucket_ms=6 * 3_600_000).collect()}
    rows = {r["msg_id"]: r for r in events.select("msg_id", "interface_no", "arrival_time", "ts_ms").collect()}
    ordered = sorted(rows.values(), key=lambda r: (r["arrival_time"], r["msg_id"]))
    expected, best = defaultdict(lambda: [0, 0]), None
    for r in ordered:
        key = (r["interface_no"], r["arrival_time"].astimezone(dt.timezone.utc).date())
        expected[key][0] += 1
        if best is not None and r["ts_ms"] < best - 3_600_000:
            expected[key][1] += 1
        best = r["ts_ms"] if best is None else max(best, r["ts_ms"])
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_top_flagged_users_two_level_ranking(spark):
    rows = []
    for u in range(40):
        rows += [("r", "login", str(m), f"user{u:02d}", "", T0, 1) for m in range(u % 7)]
    verdicts = spark.createDataFrame(rows, "rule string, family string, msg_id string, user_id string, "
                                           "send_to string, ts_ms long, isViolations int")
    verdicts = verdicts.withColumn("day", __import__("pyspark.sql.functions", fromlist=["x"]).lit(dt.date(2026, 10, 1)))
    got = [(r["rank"], r["user_id"], r["violations"]) for r in
           sorted(R.top_flagged_users(verdicts, spread=8).collect(), key=lambda r: r["rank"])]
    per_user = Counter({f"user{u:02d}": u % 7 for u in range(40) if u % 7})
    expected = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(i + 1, u, v) for i, (u, v) in enumerate(expected)]


def test_duplicate_value_report(spark):
    values = [message(interface="a"), message(interface="a"), message(interface="b"), None]
    df = feed(spark, values).unionByName(feed(spark, [message(interface="a")]))  # msg 1 delivered twice
    got = {r["interface_no"]: (r["feed_rows"], r["messages"], r["redelivered"], r["retried"])
           for r in R.duplicate_value_report(N.parse_messages(df)).collect()}
    assert got == {"a": (3, 2, 1, 1), "b": (1, 1, 0, 0), "": (1, 1, 0, 0)}


def test_archive_month_prefix(spark):
    cells = spark.createDataFrame([("20240105_1",), ("20241005_2",), ("2024015_3",), ("undated_4",)], "row_key string")
    assert [r["row_key"] for r in scan_archive(cells, as_of="2024-02-10").collect()] == ["20240105_1"]
    assert [r["row_key"] for r in scan_archive(cells, month="202410").collect()] == ["20241005_2"]


def test_feed_estimates_within_tolerance(spark, data_root):
    import os

    feed_df = spark.read.parquet(os.path.join(data_root, "sf0.01", "audit_feed.parquet"))
    events = N.typed_events(N.parse_messages(feed_df))
    rows = {r["msg_id"]: r for r in R.routed(events).select(
        "msg_id", "interface_no", "user_id", "ts_ms", "arrival_time").collect()}
    exact = defaultdict(set)
    delays = defaultdict(list)
    users = Counter()
    for r in rows.values():
        day = dt.datetime.fromtimestamp(r["ts_ms"] / 1000, dt.timezone.utc).date()
        if r["user_id"]:
            exact[(r["interface_no"], day)].add(r["user_id"])
            users[r["user_id"]] += 1
        delays[r["interface_no"]].append(r["arrival_time"].timestamp() - r["ts_ms"] / 1000)
    approx = {(r["interface_no"], r["day"]): r["approx_accounts"] for r in R.approx_distinct_accounts(events).collect()}
    assert set(approx) == set(exact)
    for key, names in exact.items():
        assert abs(approx[key] - len(names)) <= 0.05 * len(names)
    for r in R.arrival_delay_quantiles(events).collect():
        values = sorted(delays[r["interface_no"]])
        assert r["events"] == len(values)
        for q, est in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo = values[max(0, int(-(-(q - 0.01) * len(values) // 1)) - 1)]
            hi = values[min(len(values) - 1, int(-(-(q + 0.01) * len(values) // 1)) - 1)]
            assert lo - 1e-6 <= est <= hi + 1e-6
    total = sum(users.values())
    hot = {r["user_id"]: r["share"] for r in R.heavy_hitter_accounts(events).collect()}
    for user, n in users.items():
        if n >= 0.01 * total:
            assert user in hot and abs(hot[user] - n / total) <= 0.005
        if n < 0.005 * total:
            assert user not in hot
