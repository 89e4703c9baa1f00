"""Builders for small hand-made feeds used by the tests."""

import datetime as dt
import json

from auditlens.sources.tables import FEED_SCHEMA

T0 = 1790000000000  # an epoch in milliseconds, made up for the tests


def message(user="u1", ts=T0, infotype="loadlog", action="login", result="fail", interface="vpn", **extra):
    """A login-shaped audit message made up for the tests; ``extra`` keys go into base, act,
    optional, operation or root by prefix (``act__now``)."""
    base = {"userId": user, "timestamp": str(ts), "originallogid": extra.pop("logid", "1")}
    act = {"do": action, "result": result}
    optional = {}
    root = {"infotype": infotype, "interfaceNo": interface, "base": base, "operation": {"type": "t", "act": act}}
    for k, v in extra.items():
        where, key = k.split("__", 1)
        {"base": base, "act": act, "optional": optional, "operation": root["operation"], "root": root}[where][key] = v
    if optional:
        root["optional"] = optional
    return json.dumps(root)


def feed(spark, values, arrival=None):
    """A feed DataFrame: one row per value, msg ids 1.., arrival 1 hour after T0 unless given."""
    arrival = arrival or dt.datetime.fromtimestamp(T0 / 1000 + 3600, dt.timezone.utc)
    rows = [(i + 1, 0, arrival, "host", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
