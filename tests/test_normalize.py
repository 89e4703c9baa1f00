"""Parsing, routing, actor split, time padding and validation of raw messages."""

import json

from helpers import T0, feed, message

from auditlens.operators import normalize as N


def _one(spark, value, view=N.harmonize_logs):
    rows = view(feed(spark, [value])).collect()
    return rows[0] if rows else None


def test_alias_priority_skips_empty_values(spark):
    value = json.dumps({"infotype": "loadlog", "base": {"userId": "", "userid": "b", "Timestamp": str(T0)}})
    assert _one(spark, value)["raw_user_id"] == "b"


def test_unknown_spelling_gives_empty(spark):
    value = json.dumps({"infotype": "loadlog", "base": {"USERID": "x"}})
    assert _one(spark, value)["raw_user_id"] == ""


def test_keys_are_case_sensitive_and_numbers_keep_digits(spark):
    value = json.dumps({"Infotype": "AuthLog", "Interface": "iam",
                        "Base": {"userid": "u8", "Timestamp": 1704103200, "originallogid": 2}})
    row = _one(spark, value)
    assert (row["infotype"], row["interface_no"], row["timestamp"], row["original_logid"]) == (
        "AuthLog", "iam", "1704103200", "2")


def test_quote_marker_replaced_only_in_three_fields(spark):
    value = message(base__originalcmd="select !*!a!*!", act__now="!*!x", act__targetRoleIds="[!*!r!*!]")
    row = _one(spark, value)
    assert row["original_cmd"] == 'select "a"'
    assert row["target_roleids"] == '["r"]'
    assert row["now"] == "!*!x"


def test_non_objects_give_no_row(spark):
    # Deliberately broken or non-object messages, made up for the test.
    values = ["[1,2,3]", '"plain text"', "null", "", '{"a": 1', None, "{}"]
    rows = N.harmonize_logs(feed(spark, values)).collect()
    assert [r["msg_id"] for r in rows] == [7]


def test_families_overlap_and_match_case_sensitively(spark):
    values = [
        message(infotype="", action="login"),
        message(infotype="", action="LOGIN"),
        message(infotype="sensitivelog", action="update"),
    ]
    df = feed(spark, values)
    assert sorted(r["msg_id"] for r in N.login_events(df).collect()) == [1]
    assert sorted(r["msg_id"] for r in N.auth_events(df).collect()) == [3]
    assert sorted(r["msg_id"] for r in N.access_events(df).collect()) == [3]


def test_nested_optional_replaces_all_object_fields(spark):
    value = json.dumps({"infoType": "sensitivelog", "base": {"timestamp": str(T0)},
                        "operation": {"act": {"action": "select"}, "optional": {"tbname": "payroll"}},
                        "optional": {"Class": "2", "dbname": "hr", "tablename": "staff"}})
    row = _one(spark, value, N.access_events)
    assert (row["table_name"], row["database_name"], row["data_class"]) == ("payroll", "", "")
    root = _one(spark, value)
    assert (root["table_name"], root["database_name"], root["data_class"]) == ("staff", "hr", "2")


def test_actor_split(spark):
    cases = {"a": ("a", ""), "a:b:c": ("a", "b:c"), "a,b,c": ("a", "b,c"), "a,b:c": ("a,b", "c"),
             ":b": ("", "b")}
    values = [message(user=u) for u in cases]
    rows = {r["raw_user_id"]: r for r in N.resolve_actors(feed(spark, values)).collect()}
    for raw, (user, send_to) in cases.items():
        assert (rows[raw]["user_id"], rows[raw]["send_to"], rows[raw]["has_user"]) == (user, send_to, True)


def test_epoch_padding(spark):
    stamps = ["1704096000", "17040960001", "170409600012", "170409600", "1704096000123", "17040960001234"]
    values = [message(ts=s) for s in stamps]
    rows = {r["msg_id"]: r for r in N.normalize_event_time(feed(spark, values)).collect()}
    assert [rows[i + 1]["timestamp"] for i in range(6)] == [
        "1704096000000", "1704096000100", "1704096000120", "170409600", "1704096000123", "17040960001234"]
    assert rows[1]["ts_ms"] == 1704096000000
    assert rows[1]["time_text"] == "2024-01-01 08:00:00"
    assert rows[1]["time_compact"] == "20240101080000"
    assert rows[1]["local_hour"] == 8


def test_reject_reasons_in_order(spark):
    # Invalid messages made up for the test: broken JSON, date text, a future epoch, bad numbers.
    values = [
        "not json",
        message(ts="2026-10-01 10:00:00"),
        message(ts=T0 + 3 * 86_400_000),            # later than arrival plus one day
        message(act__affect="n/a"),
        message(act__affect="12.0"),
        message(act__affect=" 5 "),
        message(act__affect=""),
    ]
    rows = {r["msg_id"]: r["reject_reason"] for r in N.reject_invalid_logs(feed(spark, values)).collect()}
    assert rows == {1: "not_json", 2: "bad_time", 3: "bad_time", 4: "bad_number", 5: "bad_number"}


def test_copies_count_once(spark):
    df = feed(spark, [message()]).unionByName(feed(spark, [message()]))
    assert N.harmonize_logs(df).count() == 1
    assert N.normalize_feed(df).count() == 1


def test_parsing_matches_plain_model(spark, data_root):
    import os

    import plain_model as M

    feed_df = spark.read.parquet(os.path.join(data_root, "odd", "audit_feed.parquet"))
    got = {r["msg_id"]: r for r in N.harmonize_logs(feed_df).collect()}
    seen = set()
    for r in feed_df.select("msg_id", "value").collect():
        if r["msg_id"] in seen:
            continue
        seen.add(r["msg_id"])
        rec = M.parse(r["value"])
        if rec is None:
            assert r["msg_id"] not in got
            continue
        row = got[r["msg_id"]]
        for field in ("infotype", "interface_no", "raw_user_id", "opra_type", "data_class", "affect",
                      "original_cmd", "result", "abnormal", "target_userid", "raw_timestamp"):
            expected = rec[field]
            actual = row["timestamp"] if field == "raw_timestamp" else row[field]
            assert actual == expected, (r["msg_id"], field)
