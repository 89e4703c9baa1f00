"""Keys that the parser doesn't know, and the fields they most probably supply.

Producers rename keys now and then, and the values under a new name are lost until it stands in the lists of spellings.
A new name for a field gives itself away: it looks like a known one, its values do, or both, and the messages that
have it lack the field otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import aliases as A
from auditlens.operators.normalize import json_levels

BINS = 4096  # values are counted by a hash, so that a profile stays small however many values there are
PARENT_KEYS = {"root": A.BASE_KEYS + A.OPERATION_KEYS + A.OPTIONAL_KEYS, "operation": A.ACT_KEYS + A.OPTIONAL_KEYS}


def _constant_map(pairs: dict[str, Column]) -> Column:
    return F.create_map(*[part for key, value in pairs.items() for part in (F.lit(key), value)])


def _fields_by_parent(aliases: dict) -> dict[str, dict[str, tuple]]:
    found = {"root": {}, "base": {}, "operation": {}, "act": {}, "optional": {}}
    for field, (parent, spellings) in aliases.items():
        found[parent][field] = spellings
    return found


def _bin(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(BINS)).cast("int")


def message_keys(feed: DataFrame, aliases: dict = A.FIELD_ALIASES) -> DataFrame:
    """Every key of every message (one row per delivered copy), with the field that it is known to supply.

    field: null for an unknown key, '' for one that holds a parent object. value_bin and shape_bin: hashes of the value and of
    its make-up (runs of letters, number of digits, signs), null for an empty value or a parent object. supplied: for an unknown key, the fields
    that known keys beside it fill.
    """
    texts = {"root": ["origin_content"], "base": ["_base_text"], "operation": ["_op_text"], "act": ["_act_text"],
             "optional": ["_opt_text", "_nested_text"]}
    levels = []
    for parent, fields in _fields_by_parent(aliases).items():
        known = _constant_map({key: F.lit("") for key in PARENT_KEYS.get(parent, ())}
                              | {key: F.lit(field) for field, keys in fields.items() for key in keys} | {"": F.lit(None).cast("string")})
        for text in texts[parent]:
            entries = F.transform(F.map_entries(F.from_json(text, "map<string, string>")), lambda entry: F.struct(
                entry["key"].alias("key"), F.nullif(entry["value"], F.lit("")).alias("value"),
                F.try_element_at(known, entry["key"]).alias("field")))
            levels.append(F.struct(F.lit(parent).alias("parent"), entries.alias("entries")))
    entries = json_levels(feed, "value", ("msg_id",), fields=False).df.where("is_object").select("msg_id", F.inline(F.array(*levels)))
    filled = F.filter("entries", lambda entry: (entry["field"] != "") & entry["value"].isNotNull())
    rows = entries.select("msg_id", "parent", F.array_distinct(filled["field"]).alias("_supplied"), F.inline("entries"))
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "9")
    has_value = F.col("value").isNotNull() & (F.coalesce("field", F.lit("-")) != "")
    return rows.select("msg_id", "parent", "key", "field", F.when(has_value, _bin(F.col("value"))).alias("value_bin"),
                       F.when(has_value, _bin(shape)).alias("shape_bin"),
                       F.when(F.col("field").isNull(), F.col("_supplied")).alias("supplied"))


def _profile(rows: DataFrame, name: str) -> DataFrame:
    """(parent, name, kind, bin, share): how the filled values of each ``name`` spread over the bins."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("bin")) for kind in ("value_bin", "shape_bin")])
    counts = (rows.where("value_bin IS NOT NULL").select("parent", name, F.inline(kinds))
              .groupBy("parent", name, "kind", "bin").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("parent", name, "kind").agg(F.sum("n").alias("_total"))
    return counts.join(totals, ["parent", name, "kind"]).select("parent", name, "kind", "bin", (F.col("n") / F.col("_total")).alias("share"))


def _name_likeness(key: Column, spellings: Column) -> Column:
    """1 if a spelling differs in case and signs only, 0 if less than half of the letters agree."""
    def plain(text: Column) -> Column:
        return F.regexp_replace(F.lower(text), r"[^\p{L}0-9]", "")

    def likeness(spelling: Column) -> Column:
        longest = F.greatest(F.length(plain(spelling)), F.length(plain(key)), F.lit(1))
        return F.greatest(F.lit(0.0), 1 - 2 * F.levenshtein(plain(spelling), plain(key)) / longest)

    return F.array_max(F.transform(spellings, likeness))


def unknown_key_proposals(keys: DataFrame, aliases: dict = A.FIELD_ALIASES, least: float = 0.35) -> DataFrame:
    """Per parent and unknown key: in how many messages it stands, and the field it most probably supplies.

    keys: rows of ``message_keys``, which are read several times. A field's score is the likeness of names plus that of values
    (0 to 1 each), times the share of messages that lack the field otherwise; the best field is proposed if it reaches ``least``.
    """
    unknown = keys.where("field IS NULL").groupBy("msg_id", "parent", "key").agg(
        F.min(F.struct("value_bin", "shape_bin", "supplied")).alias("_one")).select("parent", "key", "_one.*")
    messages = unknown.groupBy("parent", "key").agg(F.count(F.lit(1)).alias("messages"))
    supplied = (unknown.select("parent", "key", F.explode("supplied").alias("field"))
                .groupBy("parent", "key", "field").agg(F.count(F.lit(1)).alias("_supplied")))
    alike = (_profile(unknown, "key").join(_profile(keys.where("field != ''"), "field").withColumnRenamed("share", "_known"),
                                           ["parent", "kind", "bin"])
             .groupBy("parent", "key", "field").agg((F.sum(F.least("share", "_known")) / 2).alias("_alike")))
    fields = _constant_map({parent: F.array(*[F.struct(F.lit(field).alias("field"), F.array(*map(F.lit, spellings)).alias("_spellings"))
                                              for field, spellings in own.items()])
                            for parent, own in _fields_by_parent(aliases).items() if own})
    scored = (messages.select("*", F.inline_outer(fields[F.col("parent")]))
              .join(supplied, ["parent", "key", "field"], "left").join(alike, ["parent", "key", "field"], "left"))
    lacking = 1 - F.coalesce("_supplied", F.lit(0)) / F.col("messages")
    score = lacking * (_name_likeness(F.col("key"), F.col("_spellings")) + F.coalesce("_alike", F.lit(0.0)))
    best = F.max(F.when(score >= least, F.struct(score.alias("score"), "field")))
    return scored.groupBy("parent", "key", "messages").agg(best["field"].alias("proposed_field")).select(
        "parent", "key", "messages", "proposed_field")
