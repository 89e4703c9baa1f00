"""Messages at the edges of what producers send, and tables that jobs append to."""

import datetime as dt
import json
from collections import Counter

from helpers import T0, message

from auditlens.operators import normalize as N
from auditlens.plans import jobs, streams
from auditlens.sources.tables import FEED_SCHEMA

ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark, values):
    return spark.createDataFrame([(k, 0, ARRIVAL, "h", value) for k, value in enumerate(values)], FEED_SCHEMA)


def test_text_after_the_object_is_malformed(spark):
    good = message(user="u", ts=T0)
    rows = N.reject_invalid_logs(feed(spark, [good, good + " trailing", good + good, good + "," + good, " " + good + "\n"])).collect()
    assert {row.msg_id: row.reject_reason for row in rows} == {1: "not_json", 2: "not_json", 3: "not_json"}


def test_a_string_that_holds_json_is_no_parent(spark):
    """The messages are made up; the second and third quote an object where one should stand."""
    whole = json.loads(message(user="u", ts=T0, action="update"))
    quoted_base = whole | {"base": json.dumps(whole["base"])}
    quoted_act = whole | {"operation": whole["operation"] | {"act": " " + json.dumps(whole["operation"]["act"])}}
    rows = {r.msg_id: (r.raw_user_id, r.opra_type) for r in N.harmonize_logs(feed(spark, map(json.dumps, [whole, quoted_base, quoted_act]))).collect()}
    assert rows == {0: ("u", "update"), 1: ("", "update"), 2: ("u", "")}


def test_years_after_9999(spark):
    values = [message(user="u", ts=ts) for ts in (1790812800000000, 253402300799999, 253402300800000, 1704096000000)]
    rows = {row.msg_id: row for row in N.normalize_event_time(feed(spark, values)).collect()}
    assert (rows[0].event_time, rows[0].time_text, rows[0].time_compact) == (None, "58718-08-08 00:00:00", "587180808000000")
    assert rows[1].time_text == "9999-12-31 23:59:59"
    assert (rows[2].event_time, rows[2].time_text, rows[2].local_hour) == (None, "10000-01-01 00:00:00", 0)
    assert rows[3].time_text == "2024-01-01 08:00:00"


def test_a_retry_leaves_the_same_table(spark, tmp_path, small_dir):
    table = str(tmp_path / "biz_log_notworklogin")
    for _ in range(2):
        rows = jobs.off_hours_login(spark, small_dir, output_dir=str(tmp_path), run_id="one")
    assert Counter(map(tuple, spark.read.parquet(table).drop("run").collect())) == Counter(map(tuple, rows.collect()))


def test_months_are_kept_apart(spark, tmp_path, small_dir):
    def extract(as_of):
        return {row.target: row.rows for row in jobs.monthly_extracts(spark, small_dir, as_of=as_of, output_dir=str(tmp_path)).collect()}

    october, november = extract("2026-11-15"), extract("2026-12-15")
    assert october != november and extract("2026-11-15") == october
    for target in october:
        counts = {row.month: row["count"] for row in spark.read.parquet(str(tmp_path / target)).groupBy("month").count().collect()}
        assert counts == {202610: october[target], 202611: november[target]}


def test_old_messages_and_late_copies_land_once(spark, tmp_path):
    """The second file holds a message that is a month older, and a copy of one that landed before."""
    day = dt.timedelta(days=1)
    first = [(1, 0, ARRIVAL, "h", "a"), (2, 0, ARRIVAL + 10 * day, "h", "b")]
    second = [(3, 0, ARRIVAL - 31 * day, "h", None), (1, 0, ARRIVAL, "h", "a"), (4, 0, ARRIVAL + 10 * day, "h", "b")]
    for rows in (first, second):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "audit_feed.parquet"))
        landed = streams.feed_ingest(spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out"))
    assert sorted(row.msg_id for row in landed.collect()) == [1, 2, 3, 4]
