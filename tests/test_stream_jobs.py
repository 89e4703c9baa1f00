"""Streaming jobs over a whole feed folder equal their batch counterparts."""

import os
from collections import Counter

from auditlens.plans import jobs, streams


def test_feed_ingest_lands_each_message_once(spark, small_dir):
    landed = streams.feed_ingest(spark, small_dir)
    feed = spark.read.parquet(os.path.join(small_dir, "audit_feed.parquet"))
    assert landed.count() == feed.select("msg_id").distinct().count()
    assert Counter(tuple(r) for r in landed.collect()) == Counter(tuple(r) for r in feed.distinct().collect())


def test_normalize_feed_routes_every_message(spark, small_dir):
    routes = {r["msg_id"]: r for r in streams.normalize_feed(spark, small_dir).collect()}
    batch = {r["msg_id"]: r for r in jobs.normalize_feed_batch(spark, small_dir).collect()}
    assert routes == batch
    rejected = {r["msg_id"]: r["reject_reason"] for r in jobs.reject_invalid_logs(spark, small_dir).collect()}
    assert {k: v["status"] for k, v in routes.items() if v["status"] != "ok"} == rejected


def test_key_object_updates_stream_equals_batch(spark, small_dir):
    stream = Counter(tuple(r) for r in streams.key_object_updates_stream(spark, small_dir).collect())
    batch = Counter(tuple(r) for r in jobs.key_object_updates(spark, small_dir).collect())
    assert stream == batch


def test_audits_over_several_runs_equal_batch(spark, small_dir, tmp_path):
    """The feed arrives in two parts, newest first, and the audit is run again on the same folder after each."""
    from auditlens import settings as S
    from auditlens.operators import normalize as N
    from auditlens.plans.audit import rule_totals, run_rules
    from auditlens.sources import tables as T

    feed = spark.read.parquet(os.path.join(small_dir, "audit_feed.parquet"))
    source = tmp_path / "in"
    for name in ("staff_directory", "watchlist"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(source / f"{name}.parquet"))
    middle = feed.approxQuantile("msg_id", [0.5], 0.01)[0]
    for part in (feed.where(feed.msg_id >= middle), feed.where(feed.msg_id < middle + 20)):
        part.coalesce(1).write.mode("append").parquet(str(source / "audit_feed.parquet"))
        totals = streams.full_audit(spark, str(source), output_dir=str(tmp_path / "out"))
    events = N.typed_events(N.parse_messages(feed))
    batch = rule_totals(run_rules(events, T.read_staff(spark, small_dir), T.read_watchlist(spark, small_dir)))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, batch.collect()))
    assert totals.count() == len(S.ALL_RULES)
    rejected = spark.read.parquet(str(tmp_path / "out" / "tables" / "quarantine"))
    assert sorted(r.msg_id for r in rejected.collect()) == sorted(r.msg_id for r in N.reject_invalid_logs(feed).collect())


def test_daily_count_on_a_day_of_25_hours(spark, tmp_path):
    """Failures before and after clocks go back belong to one local day, in streams too."""
    import datetime as dt

    from helpers import message

    from auditlens.settings import RuleSettings
    from auditlens.sources.tables import FEED_SCHEMA

    midnight = int(dt.datetime(2026, 10, 24, 22, tzinfo=dt.timezone.utc).timestamp() * 1000)  # 00:00 in Berlin
    arrival = dt.datetime(2026, 10, 26, tzinfo=dt.timezone.utc)
    rows = [(k, 0, arrival, "h", message(user="u", ts=midnight + ms, result="fail", logid=str(k)))
            for k, ms in enumerate([60_000, 12 * 3_600_000, 24 * 3_600_000 + 1_800_000, 25 * 3_600_000 + 1])]
    source = str(tmp_path / "in")
    for name, schema in (("staff_directory", "username string, hr_status string"), ("watchlist", "user_id long, username string, user_type int")):
        spark.createDataFrame([], schema).write.parquet(f"{source}/{name}.parquet")
    for row in rows:
        spark.createDataFrame([row], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/audit_feed.parquet")
        audit = streams.audit_stream(spark, source, ["daily_login_failures"], str(tmp_path / "out"), settings=RuleSettings(tz="Europe/Berlin"))
    found = audit.outputs()["daily_login_failures"].collect()
    assert sorted((r.msg_id, r.login_fail_count) for r in found) == [(0, 1), (1, 2), (2, 3), (3, 1)]
