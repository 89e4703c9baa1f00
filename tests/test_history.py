"""The merged history, delays of verdicts and other thresholds, against plain loops."""

import datetime as dt
import math
import os
import random

import plain_model as P
from auditlens.operators import login_rules as L
from auditlens.plans import audit, jobs
from auditlens.sources import tables as T


def plain_history(feed, archive):
    events = {}
    for store, rows in (("in_feed", feed), ("in_archive", archive)):
        for value, reached in rows:
            fields = P.parse(value)
            if P.reject_reason(fields, int(reached.replace(tzinfo=P.UTC).timestamp() * 1000)) is None:
                event = events.setdefault(value, {"in_feed": False, "in_archive": False, **fields})
                event[store] = True
    result = set()
    for value, e in events.items():
        time = dt.datetime.fromtimestamp(e["ts_ms"] / 1000, P.UTC).replace(tzinfo=None)
        result.add((value, time.strftime("%Y%m"), e["ts_ms"], e["user_id"], e["is_login"], e["is_auth"], e["is_access"], e["in_feed"], e["in_archive"]))
    return result


def collected(history):
    rows = history.withColumn("event_time", history.event_time.cast("double")).collect()
    found = [(r[0], r[1], round(r[2] * 1000), *r[3:]) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


def test_history_equals_a_plain_loop_after_any_number_of_runs(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    feed, archive = T.read_table(spark, odd, "audit_feed"), T.read_table(spark, odd, "log_archive")
    expected = plain_history(feed.select("value", "arrival_time").collect(), archive.select("value", "cell_time").collect())
    assert {row[7:] for row in expected} == {(True, True), (True, False), (False, True)}
    # First only messages with even ids, then all, then an archive alone: what has been merged stays.
    parts = [(feed.where("msg_id % 2 = 0"), archive.limit(0)), (feed, archive), (feed.limit(0), archive)]
    for number, (messages, cells) in enumerate(parts):
        source = str(tmp_path / f"in{number}")
        messages.write.parquet(f"{source}/audit_feed.parquet")
        cells.write.parquet(f"{source}/log_archive.parquet")
        history = jobs.event_history(spark, source, output_dir=str(tmp_path / "out"))
        if number:
            assert collected(history) == expected


def test_alerts_at_other_thresholds(spark, small_dir):
    found = {(r.rule, r.threshold): (r.alerts, r.users) for r in jobs.threshold_backtest(spark, small_dir, factors=(0.001, 0.5, 1)).collect()}
    assert len(found) == 21
    events = jobs.feed_events(spark, small_dir)
    for rule in ("hourly_login_failures", "excessive_reads"):
        spec = audit.counting_rules()[rule]
        rows = spec.verdicts(events).select("user_id", spec.count_name, "isViolations").collect()
        for factor in (0.001, 0.5, 1):
            limit = int(spec.threshold * factor)
            over = [r.user_id for r in rows if r[1] > limit]
            assert found[rule, limit] == (len(over), len(set(over) - {""}))
        assert found[rule, spec.threshold][0] == sum(r.isViolations for r in rows)
    reads = jobs.large_read(spark, small_dir).collect()
    assert found["large_read", 100][0] == sum(r.affect >= 100 for r in reads) > 0


def test_rebuild_replaces_only_the_days_in_range(spark, small_dir, tmp_path):
    files = lambda: {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    args = dict(first_day="2026-10-20", last_day="2026-11-05", output_dir=str(tmp_path))
    first = jobs.rule_table_rebuild(spark, small_dir, threshold=8, **args).collect()
    before = files()
    rows = jobs.rule_table_rebuild(spark, small_dir, threshold=1, **args).collect()
    changed = {path.parent.name[4:] for path, time in files().items() if before.get(path) != time}
    assert changed and min(changed) >= "2026-10-20" and max(changed) <= "2026-11-05"
    assert sorted(jobs.rule_table_rebuild(spark, small_dir, threshold=1, **args).collect()) == sorted(rows)

    events = jobs.feed_events(spark, small_dir)
    new = {r.msg_id: r for r in L.hourly_login_failures(events, threshold=1).collect()}
    old = {r.msg_id: r for r in first}
    assert len(rows) == len(new)
    for row in rows:
        source = new[row.msg_id] if "2026-10-20" <= str(row.day) <= "2026-11-05" else old[row.msg_id]
        assert (row.isViolations, row.abnormal_tag) == (source.isViolations, source.abnormal_tag)
