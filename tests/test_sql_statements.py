"""Queries that are also stated in SQL give the same rows as the SQL run by DuckDB."""

import os
from collections import Counter

import duckdb

from auditlens.operators import normalize as N
from auditlens.operators.normalize import RESOLVE_ACTORS_SQL
from auditlens.operators.reports import DUPLICATE_VALUE_SQL, duplicate_value_report
from auditlens.plans import jobs, streams
from auditlens.plans.streams import FEED_INGEST_SQL
from auditlens.sources.tables import ARCHIVE_MONTH_SQL


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("audit_feed", "log_archive"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and hasattr(v, "hour")
                         else v for v in r))
    return Counter(out)


def test_duplicate_value_report_equals_sql(spark, data_root):
    data = os.path.join(data_root, "odd")
    feed = spark.read.parquet(os.path.join(data, "audit_feed.parquet"))
    got = _norm(tuple(r) for r in duplicate_value_report(N.parse_messages(feed)).collect())
    assert got == _norm(_duck(data, DUPLICATE_VALUE_SQL))


def test_feed_ingest_equals_sql(spark, small_dir):
    got = Counter(r["msg_id"] for r in streams.feed_ingest(spark, small_dir).collect())
    assert got == Counter(r[0] for r in _duck(small_dir, FEED_INGEST_SQL))


def test_archive_month_scan_equals_sql(spark, small_dir):
    got = Counter((r["row_key"], r["qualifier"]) for r in jobs.archive_month_scan(spark, small_dir).collect())
    assert got == Counter((r[0], r[1]) for r in _duck(small_dir, ARCHIVE_MONTH_SQL))


def test_resolve_actors_equals_sql(spark, data_root):
    data = os.path.join(data_root, "odd")
    got = Counter(tuple(r) for r in jobs.resolve_actors(spark, data).collect())
    assert got == Counter(_duck(data, RESOLVE_ACTORS_SQL))
