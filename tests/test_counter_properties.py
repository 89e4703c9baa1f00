"""Property test: random small histories, counters and tags equal the plain loop."""

import datetime as dt

import plain_model as M
from helpers import T0, feed, message
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditlens.operators import login_rules as L
from auditlens.operators import normalize as N

ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)

history = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.sampled_from(["fail", "fail", "success"])),
    min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=history, bucket_minutes=st.sampled_from([1, 3, 60]))
def test_counters_match_loop(spark, rows, bucket_minutes):
    # Offsets are in units of 20 seconds, so ties and window edges are frequent.
    values = [message(user=u, ts=T0 + k * 20_000, result=res, logid=str(i)) for i, (u, k, res) in enumerate(rows)]
    events = N.typed_events(N.parse_messages(feed(spark, values, arrival=ARRIVAL)))
    plain = M.accepted_events([(i + 1, ARRIVAL.replace(tzinfo=None), v) for i, v in enumerate(values)])
    fail = lambda r: r["result"] == "fail"
    bucket_ms = bucket_minutes * 60_000
    cases = [
        (L.login_failure_burst(events, threshold=2, bucket_ms=bucket_ms), "login_count", 2,
         dict(kind="trailing", window_ms=300_000, policy="threshold")),
        (L.consecutive_login_failures(events, threshold=2, bucket_ms=bucket_ms), "login_fail_count", 2,
         dict(kind="streak", window_ms=300_000, policy="streak")),
    ]
    for df, col, threshold, kw in cases:
        got = {r["msg_id"]: (r[col], r["abnormal_tag"]) for r in df.collect()}
        expected = M.counters(plain, hit=fail, threshold=threshold, **kw)
        assert got == expected
