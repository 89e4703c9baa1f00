"""Single-event rules and dimension joins on small hand-made feeds."""

import datetime as dt

from helpers import T0, feed, message

from auditlens.operators import access_rules as D
from auditlens.operators import authorization_rules as A
from auditlens.operators import login_rules as L
from auditlens.operators import normalize as N


def _events(spark, values, arrival=None):
    return N.typed_events(N.parse_messages(feed(spark, values, arrival)))


def _day_start():
    return (T0 // 86_400_000) * 86_400_000


def test_off_hours_boundaries(spark):
    day = _day_start()
    stamps = [day + h * 3_600_000 + m * 60_000 + s * 1000 for h, m, s in
              ((8, 59, 59), (9, 0, 0), (17, 59, 59), (18, 0, 0))]
    arrival = dt.datetime.fromtimestamp(day / 1000 + 86_400, dt.timezone.utc)
    rows = sorted(L.off_hours_login(_events(spark, [message(ts=t) for t in stamps], arrival)).collect(),
                  key=lambda r: r["msg_id"])
    assert [r["isViolations"] for r in rows] == [1, 0, 0, 1]
    assert rows[0]["abnormal_tag"] == str(stamps[0]) + "vpn"
    assert rows[1]["abnormal_tag"] == ""


def test_departed_staff_statuses(spark):
    staff = spark.createDataFrame(
        [("a", "A"), ("b", "a"), ("c", None), ("d", "Q"), ("d", "L"), ("d", "L")], "username string, hr_status string")
    values = [message(user=u) for u in ("a", "b", "c", "d", "zz:lead")]
    rows = L.departed_staff_login(_events(spark, values), staff).collect()
    flags = sorted((r["user_id"], r["isViolations"]) for r in rows)
    assert flags == [("a", 0), ("b", 1), ("c", 1), ("d", 1), ("d", 1)]


def test_unchanged_permission(spark):
    values = [message(infotype="authlog", action="update", act__original=o, act__now=n)
              for o, n in (("r", "r"), ("r", "w"), ("", ""))]
    rows = sorted(A.unchanged_permission(_events(spark, values)).collect(), key=lambda r: r["msg_id"])
    assert [r["isViolations"] for r in rows] == [1, 0, 0]
    assert rows[0]["abnormal_tag"] == rows[0]["timestamp"] + "_vpn"


def test_key_object_and_unknown_account_use_raw_id(spark):
    watch = spark.createDataFrame([(1, "k", 3), (2, "k", 3), (3, "s", 2), (4, "n", None)],
                                  "user_id long, username string, user_type int")
    staff = spark.createDataFrame([("u7", "A"), ("u7", "A")], "username string, hr_status string")
    values = [message(infotype="authlog", action="add", user=u, operation__abnormal=ab)
              for u, ab in (("k", "x"), ("k", ""), ("s", "x"), ("n", "x"), ("zz", "x"), ("u7:lead2", ""), ("u7", ""))]
    ev = _events(spark, values)
    keyobj = sorted((r["user_id"], r["isViolations"]) for r in A.key_object_authorization(ev, watch).collect())
    assert keyobj == [("k", 0), ("k", 1), ("n", 0), ("s", 0)]
    system = sorted((r["user_id"], r["isViolations"]) for r in A.system_account_change(ev, watch).collect())
    assert system == [("k", 0), ("k", 0), ("n", 0), ("s", 1)]
    rows = A.unknown_account(ev, staff).collect()
    unknown = {r["user_id"]: r["isViolations"] for r in rows}
    assert unknown["u7:lead2"] == 1 and unknown["u7"] == 0 and len(rows) == 7


def test_large_read_threshold_is_inclusive(spark):
    values = [message(infotype="sensitivelog", action=a, act__affect=n)
              for a, n in (("select", 99_999), ("select", 100_000), ("export", 500_000))]
    ev = _events(spark, values)
    rows = sorted(D.large_read(ev).collect(), key=lambda r: r["msg_id"])
    assert [(r["affect"], r["isViolations"]) for r in rows] == [(99_999, 0), (100_000, 1)]
    assert len(D.large_export_read(ev).collect()) == 3


def test_delete_ddl_and_api_trail(spark):
    values = [message(infotype="sensitivelog", action=a, user="") for a in ("delete", "delect", "DELETE", "other")]
    values.append(message(infotype="apilog", action="select"))
    ev = _events(spark, values)
    assert sorted(r["isViolations"] for r in D.delete_operations(ev).collect()) == [0, 0, 0, 1]
    assert sorted(r["isViolations"] for r in D.ddl_operations(ev).collect()) == [0, 0, 0, 1]
    api = D.api_audit_trail(ev).collect()
    assert len(api) == 1 and api[0]["isViolations"] == 0 and api[0]["abnormal_tag"].endswith("_vpn")


def test_key_object_updates_group_per_second(spark):
    watch = spark.createDataFrame([(42, "k", 3), (43, "m", 2)], "user_id long, username string, user_type int")
    values = [message(infotype="x", action="update", user=u, ts=T0 + off, operation__abnormal="y")
              for u, off in (("42", 0), ("42", 10), ("42", 2000), ("43", 0), ("k", 0))]
    rows = D.key_object_updates(_events(spark, values), watch).collect()
    assert [(r["userId"], r["count"]) for r in rows] == [("42", 2), ("42", 1)]
    assert rows[0]["Do"] == "update" and len(rows[0]["timestamp"]) == 14
