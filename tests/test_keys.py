"""Unknown keys: counts against a plain loop, and spellings that are taken out of the lists find their field again."""

import json
import os
from collections import defaultdict

import pytest
from helpers import feed, message

from auditlens.functions import aliases as A
from auditlens.plans import jobs
from auditlens.operators.keys import message_keys, unknown_key_proposals


def first_object(parent, spellings):
    value = next((parent[key] for key in spellings if parent.get(key) not in (None, "")), None)
    return value if isinstance(value, dict) else {}


def plain_keys(value):
    """(parent, key) pairs of one message."""
    try:
        root = json.loads(value or "")
    except ValueError:
        return set()
    if not isinstance(root, dict):
        return set()
    operation = first_object(root, A.OPERATION_KEYS)
    objects = [("root", root), ("base", first_object(root, A.BASE_KEYS)), ("operation", operation),
               ("act", first_object(operation, A.ACT_KEYS)), ("optional", first_object(root, A.OPTIONAL_KEYS)),
               ("optional", first_object(operation, A.OPTIONAL_KEYS))]
    return {(parent, key) for parent, own in objects for key in own}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_equal_a_plain_loop(spark, data_root, folder):
    known = {(parent, key) for parent, keys in A.FIELD_ALIASES.values() for key in keys}
    known |= {("root", key) for key in A.BASE_KEYS + A.OPERATION_KEYS + A.OPTIONAL_KEYS}
    known |= {("operation", key) for key in A.ACT_KEYS + A.OPTIONAL_KEYS}
    messages = defaultdict(set)
    for row in spark.read.parquet(os.path.join(data_root, folder, "audit_feed.parquet")).select("msg_id", "value").collect():
        for pair in plain_keys(row.value) - known:
            messages[pair].add(row.msg_id)
    found = jobs.unknown_key_proposals(spark, os.path.join(data_root, folder)).collect()
    assert messages and {(r.parent, r.key): r.messages for r in found} == {pair: len(ids) for pair, ids in messages.items()}
    assert len(found) == len(messages)


def test_removed_spellings_find_their_field(spark, data_root):
    """One spelling of each field is taken out at a time; several fields at once."""
    right, wrong = 0, []
    for place in range(3):
        removed = {(parent, keys[place]): field for field, (parent, keys) in A.FIELD_ALIASES.items() if place < len(keys)}
        fewer = {field: (parent, tuple(key for key in keys if (parent, key) not in removed))
                 for field, (parent, keys) in A.FIELD_ALIASES.items()}
        for row in jobs.unknown_key_proposals(spark, os.path.join(data_root, "sf0.01"), fewer).collect():
            field = removed.get((row.parent, row.key))
            if field and row.messages >= 100:
                right += row.proposed_field == field
                wrong += [(row.parent, row.key, row.proposed_field)] * (row.proposed_field != field)
            elif row.key == "traceId":
                assert row.proposed_field is None
    assert right >= 30 and len(wrong) <= 0.1 * (right + len(wrong)), wrong


def test_new_names(spark, data_root):
    found = {row.key: row.proposed_field for row in jobs.unknown_key_proposals(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert found == {"USERID": "raw_user_id", "ts": "timestamp", "host_name": "hostname", "op": "opra_type", "rows": "affect",
                     "status": "result", "traceId": None}


def test_odd_messages(spark):
    values = [message(), message(base__userID=None), message(optional__x="", operation__optional={"x": 3, "tbname": "t"}), "[1]", None, "{}",
              '{"base": "text", "": 1, "deep": {"userId": "u"}}', '{"base": "{\\"inner\\": 1}"}']
    rows = unknown_key_proposals(message_keys(feed(spark, values).union(feed(spark, values)))).collect()
    assert {(r.parent, r.key, r.messages) for r in rows} == {("base", "userID", 1), ("optional", "x", 1), ("root", "", 1), ("root", "deep", 1)}
    assert not unknown_key_proposals(message_keys(feed(spark, []))).collect()


def test_parent_objects_have_no_profile(spark):
    """The text of a nested object is never compared with the values of a field, so it isn't hashed."""
    rows = message_keys(feed(spark, [message()])).collect()
    parents = [row for row in rows if row.field == ""]
    assert {row.key for row in parents} == {"base", "operation", "act"}
    assert all(row.value_bin is None and row.shape_bin is None for row in parents)
    assert all(row.value_bin is not None for row in rows if row.field)
