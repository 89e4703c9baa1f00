"""Grant chains against a plain search over all chains."""

import datetime as dt
import os
import random

from auditlens.operators.grants import grant_chains, grants_by_name
from auditlens.plans import jobs


def plain_chains(grants, origins):
    found = {}
    for origin in origins:
        # All (account, time) that chains of one more grant end at, until none is new.
        ends, seen, step = {(origin, dt.datetime.min)}, set(), 0
        while ends:
            step += 1
            ends = {(receiver, time) for account, since in ends for giver, receiver, time in grants if giver == account and time > since} - seen
            seen |= ends
            for account, time in ends:
                if account != origin:
                    steps, earliest = found.get((origin, account), (step, time))
                    found[origin, account] = steps, min(earliest, time)
    return found


def test_chains_equal_a_plain_search(spark):
    draw = random.Random(6)
    names = [f"u{k}" for k in range(14)]
    rows = {(*draw.sample(names, 2), dt.datetime(2026, 10, 1) + dt.timedelta(minutes=draw.randrange(40))) for _ in range(45)}
    watched = [(1, "u1", 2), (2, "u2", None), (3, "", 3), (4, None, 1), (5, "u1", 3)]
    found = grant_chains(spark.createDataFrame(list(rows), "giver string, receiver string, event_time timestamp"),
                         spark.createDataFrame(watched, "user_id long, username string, user_type int")).collect()
    expected = plain_chains(rows, ["u1", "u2", "3", "4"])
    assert {(r.origin, r.account): (r.grants, r.reached_at) for r in found} == expected and len(found) == len(expected)
    assert max(r.grants for r in found) > 2


def test_logged_grants(spark, data_root):
    odd = os.path.join(data_root, "odd")
    watchlist = spark.read.parquet(f"{odd}/watchlist.parquet")
    names = {str(r.user_id): r.username for r in watchlist.collect() if r.username}
    events = jobs._history(spark, odd, cells_arrive=True).where("is_auth_family AND opra_type = 'add'").select("user_id", "target_userid", "event_time").collect()
    expected = {(names.get(r[0], r[0]), names.get(r[1], r[1]), r[2]) for r in events if r[0] and r[1]}
    expected = {row for row in expected if row[0] != row[1]}
    found = [tuple(r) for r in grants_by_name(jobs._history(spark, odd, cells_arrive=True), watchlist).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    origins = {r.username or str(r.user_id) for r in watchlist.collect()}
    chains = {(r.origin, r.account): (r.grants, r.reached_at) for r in jobs.grant_chains(spark, odd).collect()}
    assert chains == plain_chains(expected, origins)
