"""Normalisation: raw JSON audit messages -> typed, routed, validated event rows.

Every message is read once per nesting level with ``json_tuple``, which pulls out
only the key spellings the parser knows, so parsing stays inside the JVM.
Copies of a message (same msg_id) are identical, so every per-row step here may
run before de-duplication; de-duplication is left to the caller, after its filters
and projection, so that only the rows and columns it needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions import aliases as A
from auditlens.functions import columns as C

# Columns of one harmonised message, in output order.
HARMONIZED_COLUMNS = ("msg_id", "arrival_time") + A.PARSED_FIELDS + ("origin_content",)


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return f"`{name}`"


class JsonLevels:
    """A message split into its nesting levels, with one text column per known key.

    Levels: ``root``, ``base``, ``operation``, ``act``, ``optional`` (root optional)
    and ``nested`` (operation.optional). Each level is read with one ``json_tuple``
    pass over its JSON text, which extracts only the spellings the parser knows.
    Expressions are built as SQL text, so a whole parse is a handful of calls into
    the JVM however many spellings there are.
    """

    def __init__(self, df: DataFrame, names: dict):
        self.df = df
        self.names = names

    def value_sql(self, level: str, key: str) -> str:
        return _ident(self.names[level][key])

    def first_filled_sql(self, level: str, keys) -> str:
        return "coalesce(" + ", ".join(f"nullif({self.value_sql(level, k)}, '')" for k in keys) + ")"

    def pick_sql(self, level: str, keys) -> str:
        return f"coalesce({self.first_filled_sql(level, keys)}, '')"

    def value(self, level: str, key: str) -> Column:
        return F.col(self.names[level][key])

    def pick(self, level: str, keys) -> Column:
        return F.expr(self.pick_sql(level, keys))


def _level_keys() -> dict:
    keys = {lvl: [] for lvl in ("root", "base", "operation", "act", "optional")}
    for _, (parent, aliases) in A.FIELD_ALIASES.items():
        keys[parent] += [k for k in aliases if k not in keys[parent]]
    keys["root"] += list(A.BASE_KEYS + A.OPERATION_KEYS + A.OPTIONAL_KEYS)
    keys["operation"] += list(A.ACT_KEYS + A.OPTIONAL_KEYS)
    keys["nested"] = list(keys["optional"])
    return keys


def _is_object_sql(text: str, value_cols) -> str:
    """True when text is one JSON object and nothing else."""
    any_value = " OR ".join(f"{c} IS NOT NULL" for c in value_cols)
    whole = f"coalesce(json_array_length(concat('[', {text}, ']')) = 1, false)"
    return (f"CASE WHEN NOT startswith(ltrim({text}), '{{') THEN false WHEN ({any_value}) THEN {whole} "
            f"ELSE json_object_keys({text}) IS NOT NULL AND {whole} END")


def json_levels(df: DataFrame, value_col: str, keep, fields: bool = True) -> JsonLevels:
    """Split every message into its levels (see ``JsonLevels``).

    A parent is the first of its spellings whose value is neither null nor ''; a
    parent that is missing or not an object yields nulls for its keys. Adds
    ``origin_content``, ``is_object`` (the message is a JSON object) and
    ``has_nested`` (operation.optional is an object). Without ``fields`` only the texts of the
    levels are found, not the keys in them, and ``has_nested`` is left out.
    """
    keys = _level_keys() if fields else {"root": A.BASE_KEYS + A.OPERATION_KEYS + A.OPTIONAL_KEYS, "operation": A.ACT_KEYS + A.OPTIONAL_KEYS}
    names = {lvl: {k: f"_{lvl}_{i}" for i, k in enumerate(ks)} for lvl, ks in keys.items()}
    lv = JsonLevels(None, names)

    def tuple_sql(text: str, lvl: str) -> str:
        cols = ", ".join(names[lvl][k] for k in keys[lvl])
        return f"json_tuple({text}, {', '.join(_lit(k) for k in keys[lvl])}) AS ({cols})"

    def parent_sql(text: str, lvl: str, parents) -> str:
        """The first filled parent. A string that itself holds JSON is no object: it becomes a text without keys."""
        def checked(key: str) -> str:
            value, path = lv.value_sql(lvl, key), _lit(f"$.{key}")
            kind = f"schema_of_variant(try_variant_get(try_parse_json({text}), {path}, 'variant'))"
            return f"CASE WHEN startswith(ltrim({value}), '{{') AND {kind} = 'STRING' THEN '-' ELSE {value} END"

        closer = "coalesce(" + ", ".join(f"nullif({checked(key)}, '')" for key in parents) + ")"
        # In a branch of its own, the closer look parses only the messages that need it.
        return f"CASE WHEN _quotes_json THEN {closer} ELSE {lv.first_filled_sql(lvl, parents)} END"

    out = df.selectExpr(*[_ident(c) for c in keep], f"{_ident(value_col)} AS origin_content")
    # Few messages have a string value that starts like an object; only these need the closer look.
    out = out.selectExpr("*", r"""coalesce(origin_content RLIKE ':\\s*"\\s*[{]', false) AS _quotes_json""")
    out = out.selectExpr("*", tuple_sql("origin_content", "root"))
    root_cols = [_ident(c) for c in names["root"].values()]
    out = out.selectExpr(
        "*", f"{_is_object_sql('origin_content', root_cols)} AS is_object",
        f"{parent_sql('origin_content', 'root', A.BASE_KEYS)} AS _base_text",
        f"{parent_sql('origin_content', 'root', A.OPERATION_KEYS)} AS _op_text",
        f"{parent_sql('origin_content', 'root', A.OPTIONAL_KEYS)} AS _opt_text")
    if fields:
        out = out.selectExpr("*", tuple_sql("_base_text", "base"))
    out = out.selectExpr("*", tuple_sql("_op_text", "operation"))
    out = out.selectExpr("*", f"{parent_sql('_op_text', 'operation', A.ACT_KEYS)} AS _act_text",
                         f"{parent_sql('_op_text', 'operation', A.OPTIONAL_KEYS)} AS _nested_text")
    if not fields:
        lv.df = out
        return lv
    out = out.selectExpr("*", tuple_sql("_act_text", "act"))
    out = out.selectExpr("*", tuple_sql("_opt_text", "optional"))
    out = out.selectExpr("*", tuple_sql("_nested_text", "nested"))
    nested_cols = [_ident(c) for c in names["nested"].values()]
    out = out.selectExpr("*", f"coalesce(_nested_text IS NOT NULL AND {_is_object_sql('_nested_text', nested_cols)}, "
                              "false) AS has_nested")
    lv.df = out
    return lv


def _in(values) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


def _integer_text_sql(col: str) -> str:
    return f"({col} = '' OR {col} RLIKE " + r"'^\\s*[+-]?[0-9]+\\s*$')"


def parse_messages(df: DataFrame, value_col: str = "value", keep=("msg_id", "arrival_time"),
                   max_clock_skew_ms: int = S.DAY_MS) -> DataFrame:
    """Parse every row of ``df`` (one JSON message per row) into the audit columns.

    Output columns: those in ``keep``; ``origin_content`` (the message text);
    ``is_object``; the parsed text fields (object fields from the root optional,
    ``raw_timestamp`` as parsed and ``timestamp`` padded to 13 digits);
    ``access_<field>`` (object fields as data-access events choose them);
    ``event_<field>`` (object fields as this message's families choose them);
    ``is_login_family``/``is_auth_family``/``is_access_family``; ``user_id``,
    ``send_to``; ``ts_ms``, ``event_time``; ``reject_reason`` (null when accepted).
    Rows without ``arrival_time`` skip the clock-skew test.
    """
    keep = [c for c in keep if c in df.columns]
    has_arrival = "arrival_time" in df.columns
    lv = json_levels(df, value_col, keep)
    fields = []
    for name in A.PARSED_FIELDS:
        parent, keys = A.FIELD_ALIASES[name]
        expr = lv.pick_sql(parent, keys)
        if name in A.QUOTED_FIELDS:
            expr = f"replace({expr}, {_lit(A.QUOTE_MARKER)}, '\"')"
        fields.append(f"{expr} AS {_ident('raw_timestamp' if name == 'timestamp' else name)}")
    for n in A.OBJECT_FIELDS:
        keys = A.FIELD_ALIASES[n][1]
        fields.append(f"CASE WHEN has_nested THEN {lv.pick_sql('nested', keys)} "
                      f"ELSE {lv.pick_sql('optional', keys)} END AS access_{n}")
    parsed = lv.df.selectExpr(*[_ident(c) for c in keep], "origin_content", "is_object", *fields)

    parsed = parsed.selectExpr("*", "lower(infotype) AS _info")
    info, act = "_info", "opra_type"
    raw = "raw_user_id"
    cut = f"(CASE WHEN instr({raw}, ':') > 0 THEN instr({raw}, ':') ELSE instr({raw}, ',') END)"
    routed = parsed.selectExpr(
        "*",
        f"is_object AND ({info} IN {_in(S.LOGIN_INFOTYPES)} OR {act} IN {_in(S.LOGIN_ACTIONS)}) AS is_login_family",
        f"is_object AND ({info} IN {_in(S.AUTH_INFOTYPES)} OR {act} IN {_in(S.AUTH_ACTIONS)}) AS is_auth_family",
        f"is_object AND ({info} IN {_in(S.ACCESS_INFOTYPES)} OR {act} IN {_in(S.ACCESS_ACTIONS)}) AS is_access_family",
        "CASE WHEN length(raw_timestamp) BETWEEN 10 AND 12 THEN rpad(raw_timestamp, 13, '0') "
        "ELSE raw_timestamp END AS `timestamp`",
        f"CASE WHEN {cut} > 0 THEN substr({raw}, 1, {cut} - 1) ELSE {raw} END AS user_id",
        f"CASE WHEN {cut} > 0 THEN substr({raw}, {cut} + 1) ELSE '' END AS send_to",
    ).drop("_info")
    timed = routed.selectExpr("*", "CASE WHEN `timestamp` RLIKE '^[0-9]{1,18}$' THEN CAST(`timestamp` AS BIGINT) END "
                                   "AS ts_ms")
    timed = timed.selectExpr("*", f"CASE WHEN ts_ms <= {C.MAX_TS_MS} THEN timestamp_millis(ts_ms) END AS event_time")
    chosen = {n: f"CASE WHEN is_access_family THEN access_{n} ELSE {_ident(n)} END" for n in A.OBJECT_FIELDS}
    too_late = (f"coalesce(event_time > arrival_time + INTERVAL {int(max_clock_skew_ms)} MILLISECONDS, false)"
                if has_arrival else "false")
    reason = ("CASE WHEN NOT is_object THEN 'not_json' "
              f"WHEN NOT (`timestamp` RLIKE '^[0-9]{{13}}$') OR {too_late} THEN 'bad_time' "
              f"WHEN NOT {_integer_text_sql(chosen['data_class'])} OR NOT {_integer_text_sql('affect')} "
              "THEN 'bad_number' END AS reject_reason")
    out = timed.selectExpr("*", *[f"{chosen[n]} AS event_{n}" for n in A.OBJECT_FIELDS], reason)
    return parse_once(out)


def parse_once(df: DataFrame) -> DataFrame:
    """Pin the parsed columns so that later filters read them instead of re-parsing.

    Without this, Catalyst pushes a filter such as ``reject_reason IS NULL`` below the
    projections by substituting definitions, which re-parses the JSON text once per
    referenced field inside the filter and generates code too large to compile. A
    filter is never pushed through a generator onto the generator's own output, so
    each message is parsed exactly once and later filters test plain columns.
    """
    return df.selectExpr("inline(array(struct(*)))")


def typed_events(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted messages, with numeric class and rows affected, local hour and event tag."""
    return parsed.where("reject_reason IS NULL").selectExpr(
        "*",
        "CASE WHEN event_data_class = '' THEN 0 ELSE try_cast(event_data_class AS INT) END AS data_class_num",
        # A number beyond the range of BIGINT counts as the largest or smallest one.
        "CASE WHEN affect = '' THEN CAST(0 AS BIGINT) ELSE coalesce(try_cast(affect AS BIGINT), "
        f"CASE WHEN startswith(ltrim(affect), '-') THEN -{2**63 - 1} ELSE {2**63 - 1} END) END AS affect_num",
        f"hour({C.local_time_sql('ts_ms', tz)}) AS local_hour",
        "concat(`timestamp`, '_', interface_no) AS event_tag",
        "raw_user_id <> '' AS has_user",
    )


def one_per_message(df: DataFrame, key: str | list[str] = "msg_id", unique: bool = False) -> DataFrame:
    """Keep one row per message id. Copies of a message are identical, so any row will do.

    A row number per key needs one shuffle and one sort on the key and no map-side
    work, which suits full rows where copies are rare; the output stays partitioned
    and sorted by the key for a following join on it. ``unique`` says that no copies are left: nothing is shuffled then.
    """
    if unique:
        return df
    first = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy", first).where("_copy = 1").drop("_copy")


def _harmonized(parsed: DataFrame, object_from_access: bool = False) -> list[Column]:
    cols = []
    for c in HARMONIZED_COLUMNS:
        if c == "timestamp":
            cols.append(F.col("raw_timestamp").alias("timestamp"))
        elif object_from_access and c in A.OBJECT_FIELDS:
            cols.append(F.col("access_" + c).alias(c))
        else:
            cols.append(F.col(c))
    return cols


# --------------------------------------------------------------------------- views


def harmonize_logs(feed: DataFrame) -> DataFrame:
    """One row of named text fields per distinct message whose value is a JSON object."""
    parsed = parse_messages(feed)
    return one_per_message(parsed.where("is_object").select(*_harmonized(parsed)))


def login_events(feed: DataFrame) -> DataFrame:
    """Harmonised login, logout and authentication messages."""
    parsed = parse_messages(feed)
    return one_per_message(parsed.where("is_login_family").select(*_harmonized(parsed)))


def auth_events(feed: DataFrame) -> DataFrame:
    """Harmonised authorization (permission change) messages."""
    parsed = parse_messages(feed)
    return one_per_message(parsed.where("is_auth_family").select(*_harmonized(parsed)))


def access_events(feed: DataFrame) -> DataFrame:
    """Harmonised data-access messages; object fields come from operation.optional when it is an object."""
    parsed = parse_messages(feed)
    return one_per_message(parsed.where("is_access_family").select(*_harmonized(parsed, object_from_access=True)))


# The actor split stated in SQL (DuckDB dialect): the user id comes from the first
# non-empty spelling of base, then of the user key inside it.
RESOLVE_ACTORS_SQL = """
WITH m AS (
  SELECT DISTINCT msg_id, value FROM audit_feed WHERE try(json_type(value)) = 'OBJECT'
), b AS (
  SELECT msg_id, coalesce(nullif(json_extract_string(value, '$.base'), ''),
                          nullif(json_extract_string(value, '$.Base'), '')) AS base
  FROM m
), u AS (
  SELECT msg_id, coalesce(nullif(try(json_extract_string(base, '$.userId')), ''),
                          nullif(try(json_extract_string(base, '$.userid')), ''), '') AS raw
  FROM b
)
SELECT msg_id, raw AS raw_user_id,
       CASE WHEN strpos(raw, ':') > 0 THEN substr(raw, 1, strpos(raw, ':') - 1)
            WHEN strpos(raw, ',') > 0 THEN substr(raw, 1, strpos(raw, ',') - 1) ELSE raw END AS user_id,
       CASE WHEN strpos(raw, ':') > 0 THEN substr(raw, strpos(raw, ':') + 1)
            WHEN strpos(raw, ',') > 0 THEN substr(raw, strpos(raw, ',') + 1) ELSE '' END AS send_to,
       raw <> '' AS has_user
FROM u
"""


def resolve_actors(feed: DataFrame) -> DataFrame:
    """Acting user and alert recipient of every harmonised message."""
    parsed = parse_messages(feed)
    return one_per_message(parsed.where("is_object").select(
        "msg_id", "raw_user_id", "user_id", "send_to", (F.col("raw_user_id") != "").alias("has_user")))


def normalize_event_time(feed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Padded epoch text, epoch milliseconds, event time and its local renderings."""
    parsed = parse_messages(feed)
    # The calendar repeats every 400 years: later times are rendered in an earlier cycle, with their own year.
    cycles = F.greatest(F.lit(0), F.ceil((F.col("ts_ms") - C.MAX_TS_MS) / C.CYCLE_MS))
    local = C.local_time(F.col("ts_ms") - cycles * C.CYCLE_MS, tz)
    year = (F.year(local) + cycles * 400).cast("string")
    return one_per_message(parsed.where("is_object").select(
        "msg_id", "timestamp", "ts_ms", "event_time",
        F.hour(local).alias("local_hour"),
        F.concat(year, F.date_format(local, "MMddHHmmss")).alias("time_compact"),
        F.concat(year, F.date_format(local, "-MM-dd HH:mm:ss")).alias("time_text"),
    ))


def reject_invalid_logs(feed: DataFrame) -> DataFrame:
    """Messages that cannot be audited, with the first reason that fails."""
    parsed = parse_messages(feed)
    return one_per_message(parsed.where(F.col("reject_reason").isNotNull()).select(
        "msg_id", "reject_reason", F.col("origin_content").alias("value")))


def route_messages(parsed: DataFrame, *more: str) -> DataFrame:
    """Status, family membership, actor and time of every message (see ``normalize_feed``), and ``more`` columns."""
    ok = F.col("reject_reason").isNull()
    parsed_ok = F.col("is_object")
    return parsed.select(
        "msg_id",
        F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("status"),
        (ok & F.col("is_login_family")).alias("is_login"),
        (ok & F.col("is_auth_family")).alias("is_auth"),
        (ok & F.col("is_access_family")).alias("is_access"),
        F.when(parsed_ok, F.col("user_id")).alias("user_id"),
        F.when(parsed_ok, F.col("send_to")).alias("send_to"),
        F.when(parsed_ok, F.col("ts_ms")).alias("ts_ms"),
        F.when(parsed_ok, F.col("event_time")).alias("event_time"),
        *more,
    )


def normalize_feed(feed: DataFrame) -> DataFrame:
    """One routed, validated row per distinct message of the feed."""
    return one_per_message(route_messages(parse_messages(feed)))
