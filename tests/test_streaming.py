"""The streaming audit equals the batch rules, across micro-batches, copies and a restart."""

import datetime as dt
import os
import time
from collections import Counter

from helpers import T0, feed, message

from auditlens import settings as S
from auditlens.operators import login_rules as L
from auditlens.operators import normalize as N
from auditlens.plans.audit import counting_rules
from auditlens.sources.tables import FEED_SCHEMA
from auditlens.streaming.landing import land, new_messages
from auditlens.streaming.recount import _standing_before, recount
from auditlens.streaming.runner import AuditStream, single_event_rules

ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
RULES = ["off_hours_login", "hourly_login_failures", "consecutive_login_failures"]


def _write_file(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(path)
    time.sleep(1.1)  # file streams order files by modification time


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_matches_batch_across_batches_and_restart(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    specs = [(f"u{i % 3}", i * 20_000, "fail" if i % 4 else "success") for i in range(60)]
    rows = [(i + 1, 0, ARRIVAL, "h", message(user=u, ts=T0 + off, result=res, logid=str(i)))
            for i, (u, off, res) in enumerate(specs)]
    # Three files in event-time order; message 5 is delivered again in the last file.
    chunks = [rows[:20], rows[20:40], rows[40:] + [rows[4]]]
    dims = lambda: (spark.createDataFrame([], "username string, hr_status string"),
                    spark.createDataFrame([], "user_id long, username string, user_type int"))
    root = str(tmp_path / "audit")
    for i, chunk in enumerate(chunks):
        _write_file(spark, str(src), f"part{i}", chunk)
        # A new AuditStream object per run: the query restarts from its checkpoint.
        audit = AuditStream(spark, root, RULES, dims, lateness_ms=5 * 60_000)
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(str(src) + "/*/*.parquet")
        audit.start(stream, {"availableNow": True}).awaitTermination()
    audit.settle()
    events = N.typed_events(N.parse_messages(spark.createDataFrame(rows, FEED_SCHEMA)))
    batch = {"off_hours_login": L.off_hours_login(events),
             "hourly_login_failures": L.hourly_login_failures(events),
             "consecutive_login_failures": L.consecutive_login_failures(events)}
    outputs = audit.outputs()
    for rule in RULES:
        assert _counter(outputs[rule]) == _counter(batch[rule]), rule


def test_rows_behind_the_watermark_are_dropped(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    first = [(1, 0, ARRIVAL, "h", message(user="u", ts=T0 + 3_600_000, logid="1"))]
    late = [(2, 0, ARRIVAL, "h", message(user="u", ts=T0, logid="2")),
            (3, 0, ARRIVAL, "h", message(user="u", ts=T0 + 3_600_000 - 60_000, logid="3"))]
    dims = lambda: (spark.createDataFrame([], "username string, hr_status string"),
                    spark.createDataFrame([], "user_id long, username string, user_type int"))
    root = str(tmp_path / "audit")
    for i, chunk in enumerate([first, late]):
        _write_file(spark, str(src), f"part{i}", chunk)
        audit = AuditStream(spark, root, ["hourly_login_failures"], dims, lateness_ms=10 * 60_000)
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(str(src) + "/*/*.parquet")
        audit.start(stream, {"availableNow": True}).awaitTermination()
    audit.settle()
    got = sorted((r["msg_id"], r["login_fail_count"]) for r in audit.outputs()["hourly_login_failures"].collect())
    assert got == [(1, 2), (3, 1)]


def test_time_ordered_batches_on_real_feed(spark, tmp_path, small_dir):
    """Five micro-batches in event-time order with one hour of lateness: rows are released in
    every batch and counted with the carried context; the result equals the batch rules."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from auditlens.operators import access_rules as D
    from auditlens.sources import tables as T

    feed = spark.read.parquet(os.path.join(small_dir, "audit_feed.parquet"))
    events = N.typed_events(N.parse_messages(feed))
    ts = events.select("msg_id", "ts_ms").dropDuplicates(["msg_id"])
    ranked = feed.join(ts, "msg_id", "left").withColumn(
        "_part", F.ntile(5).over(Window.orderBy(F.coalesce("ts_ms", F.lit(0)), "msg_id")))
    src = tmp_path / "feed"
    rules = ["hourly_login_failures", "daily_login_failures", "insert_burst"]
    dims = lambda: (T.read_staff(spark, small_dir), T.read_watchlist(spark, small_dir))
    audit = AuditStream(spark, str(tmp_path / "audit"), rules, dims, lateness_ms=3_600_000)
    for i in range(1, 6):
        part = ranked.where(F.col("_part") == i).drop("_part", "ts_ms").collect()
        _write_file(spark, str(src), f"part{i}", [tuple(r) for r in part])
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(src) + "/*/*.parquet")
    audit.start(stream, {"availableNow": True}).awaitTermination()
    audit.settle()
    outputs = audit.outputs()
    batch = {"hourly_login_failures": L.hourly_login_failures(events),
             "daily_login_failures": L.daily_login_failures(events),
             "insert_burst": D.insert_burst(events)}
    for rule in rules:
        assert _counter(outputs[rule]) == _counter(batch[rule]), rule


def test_rules_on_single_events_shuffle_no_messages(spark):
    """Landed events hold each message once, so no rule has to look for copies again."""
    events = N.typed_events(N.parse_messages(feed(spark, [message(), message(infotype="sensitivelog", action="select")])))
    for name in ("off_hours_login", "off_hours_authorization", "unchanged_permission", "large_read", "delete_operations",
                 "ddl_operations", "api_audit_trail"):
        plan = single_event_rules()[name](events, None, None)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Window" not in plan, name


def test_standing_is_kept_for_active_accounts_only(spark, tmp_path):
    """Twenty accounts that are active on one day each, made up for the test, don't leave twenty rows a day."""
    days = [message(user=f"u{k}", ts=T0 + k * S.DAY_MS) for k in range(20)]
    events = N.typed_events(N.parse_messages(feed(spark, days, dt.datetime(2100, 1, 1))))
    rule, first = counting_rules()["login_failure_burst"], T0 // S.DAY_MS
    recount(rule, events, first, str(tmp_path / "table"), str(tmp_path / "standing"))
    standing = spark.read.parquet(str(tmp_path / "standing"))
    assert standing.count() < 60
    before = _standing_before(spark, str(tmp_path / "standing"), first + 18, ["user_id", "event_tag"]).collect()
    assert sorted(row.user_id for row in before) == sorted(f"u{k}" for k in range(18))


def test_first_batch_lands_in_few_files(spark, tmp_path):
    """Months of messages, made up for the test, leave a few files for each day, not one from every task."""
    rows = [(k, 0, dt.datetime(2026, 1, 1 + k % 20, 12), "host", "{}") for k in range(2000)]
    batch = spark.createDataFrame(rows + rows[:50], FEED_SCHEMA).repartition(8)
    land(new_messages(batch, 0, str(tmp_path / "landed")), 0, str(tmp_path / "landed"))
    assert len(list(tmp_path.glob("landed/batch=0/*/*.parquet"))) <= 40
    landed = spark.read.parquet(str(tmp_path / "landed"))
    assert sorted(row.msg_id for row in landed.collect()) == list(range(2000))
