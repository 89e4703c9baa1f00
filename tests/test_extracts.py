"""Archive month scan and monthly extracts against a plain loop over the archive."""

import datetime as dt
import os
import re

import plain_model as M

from auditlens.plans import jobs


def _expected_cells(spark, data_dir, month, keep):
    cells = spark.read.parquet(os.path.join(data_dir, "log_archive.parquet")).collect()
    out = []
    for c in cells:
        if not (c["row_key"].startswith(month) and re.match(r"[0-9]{8}", c["row_key"])):
            continue
        rec = M.parse(c["value"])
        if M.reject_reason(rec) is None and keep(rec):
            out.append((c, rec))
    return out


def test_access_extract_matches_loop(spark, small_dir):
    expected = _expected_cells(spark, small_dir, "202610",
                               lambda r: r["is_access"] and r["infotype"].lower() == "sensitivelog")
    got = {(r["row_key"], r["qualifier"]): r for r in jobs.access_extract(spark, small_dir, month="202610").collect()}
    assert len(got) == len(expected) > 0
    for cell, rec in expected:
        row = got[(cell["row_key"], cell["qualifier"])]
        when = dt.datetime.fromtimestamp(rec["ts_ms"] / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        assert (row["platform"], row["account"], row["cmd"], row["start_time"]) == (
            rec["interface_no"], rec["raw_user_id"], rec["opra_type"], when)
        assert row["output"] == (int(rec["affect"]) if rec["affect"].strip() else 0)


def test_authorization_extract_and_monthly_counts(spark, small_dir):
    expected = _expected_cells(spark, small_dir, "202611", lambda r: r["infotype"].lower() == "authlog")
    got = jobs.authorization_extract(spark, small_dir, month="202611").collect()
    assert len(got) == len(expected) > 0
    assert all(r["Infotype"].lower() == "authlog" for r in got)
    counts = {r["target"]: r["rows"] for r in jobs.monthly_extracts(spark, small_dir, as_of="2026-12-15").collect()}
    assert counts["authorization_extract"] == len(expected)
