"""Raw topic messages: decode, default, identify, conform, validate, encode.

A landed message is ``partition, offset, topic, broker_ts, key, value`` with a
UTF-8 JSON object in ``value``. Decoding keeps every message: payloads that are
not JSON objects are marked, never dropped, so that a quarantine can hold them.

The JSON is parsed once per message into a map of VARIANT values, which gives
both the keys present (an omitted key and an explicit null differ) and the JSON
type of every value (a number is not a string).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlane.config import DEFAULT_CURRENCY, LEDGER_LENGTHS
from fraudlane.functions.expressions import UUID_PATTERN, parse_iso_timestamp

TX_STRING_FIELDS = ["tx_id", "client_id", "currency", "country", "merchant_cat", "ip_address"]

# A JSON number as written (no leading '+', no spaces).
NUMBER_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"

FIELDS = "_fields"  # internal: map<string, variant> of the payload's top-level keys


def _field(name: str) -> Column:
    return F.col(f"_v_{name}")


def _json_type(name: str) -> Column:
    return F.col(f"_t_{name}")


def with_field_types(df: DataFrame, names: list[str]) -> DataFrame:
    """Pull each named value out of the payload map with its JSON type, once per row.

    Later expressions refer to these columns, so the type of a value is
    computed once however many checks use it.
    """
    vals = df.select("*", *[F.try_element_at(F.col(FIELDS), F.lit(n)).alias(f"_v_{n}") for n in names])
    return vals.select("*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])


def drop_field_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_v_") or c.startswith("_t_")], FIELDS)


def _has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("keys"), F.lit(name)), F.lit(False))


def string_field(name: str) -> Column:
    """The JSON string under ``name``; null when absent, null or not a string."""
    return F.when(_json_type(name) == "STRING", F.variant_get(_field(name), "$", "string"))


def text_field(name: str) -> Column:
    """The value under ``name`` as text: strings as they are, other values as JSON."""
    return (
        F.when(_json_type(name) == "STRING", F.variant_get(_field(name), "$", "string"))
        .when(_json_type(name) == "VOID", F.lit(None).cast("string"))
        .otherwise(F.to_json(_field(name)))
    )


def boolean_field(name: str) -> Column:
    return F.when(_json_type(name) == "BOOLEAN", F.variant_get(_field(name), "$", "boolean"))


def number_text(name: str) -> Column:
    """A JSON number exactly as written in the payload, or the string it holds.

    Spark normalises parsed numbers (``17.730`` becomes ``17.73``, large values
    go to scientific notation), so the digits are taken from the payload text.
    Nested objects may hold a field of the same name; the digits must have the
    parsed top-level value.
    """
    pattern = r'"' + name + r'"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'
    value = F.variant_get(_field(name), "$", "double")
    found = F.filter(F.regexp_extract_all(F.col("raw"), F.lit(pattern), F.lit(1)), lambda t: t.try_cast("double") == value)
    written = F.coalesce(F.get(found, F.lit(0)), F.lit(""))
    return (
        F.when(_json_type(name).rlike(NUMERIC_TYPES), F.when(written != "", written).otherwise(F.variant_get(_field(name), "$", "string")))
        .otherwise(text_field(name))
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrived in fewer splits than there are cores.

    JSON parsing is the costliest per-row step; a small landed file is often a
    single Parquet row group, hence one task. A large topic already has many
    splits and is left untouched (no extra shuffle at scale). Streaming
    inputs are never repartitioned here.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def settle(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row before any later filter.

    Catalyst pushes a filter below the projections it reads and substitutes
    the expressions behind its columns. For a decoded message that inlines
    the JSON parse into the predicate once per reference, about a hundred
    parses per row for ``valid``, and runs them before :func:`spread`. A
    one-row ``inline`` is a plan node that a filter on its output cannot pass,
    so the parse and the checks are evaluated exactly once, in parallel.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def json_objects(text: Column) -> Column:
    """The JSON objects that a text holds one after the other, as an array.

    Read as elements of an array, an object followed by more text or
    written with single quotes is refused instead of being cut short.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", {"allowSingleQuotes": "false"})


def only_object(text: Column, objects: Column) -> Column:
    """Fields of a text that is one JSON object and nothing else; null for any other text. ``objects`` are its :func:`json_objects`."""
    return F.when((F.size(objects) == 1) & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*\z"), F.get(objects, F.lit(0)))


def parse_payload(messages: DataFrame) -> DataFrame:
    """Add ``raw`` (UTF-8 text or null), ``keys`` (sorted) and ``parsed``.

    The parsed text is a column of its own, as Spark would parse the text again for each use of the expression.
    """
    text = F.col("value").cast("string")
    return settle(
        spread(messages).withColumn("raw", F.when(F.is_valid_utf8(text), text))
        .withColumn("_objects", json_objects(F.col("raw")))
        .withColumn(FIELDS, only_object(F.col("raw"), F.col("_objects")))
        .drop("_objects")
        .withColumn("parsed", F.col(FIELDS).isNotNull())
        .withColumn("keys", F.coalesce(F.array_sort(F.map_keys(F.col(FIELDS))), F.array().cast("array<string>")))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed fields of raw transaction messages, one row per message.

    Adds ``parsed, tx_id, client_id, amount_text, currency, country,
    merchant_cat, ip_address, ts, keys, raw``; the internal payload map stays
    for the later steps and is dropped by :func:`finish`.
    """
    df = with_field_types(parse_payload(messages), TX_STRING_FIELDS + ["amount", "timestamp", "is_fraud"])
    return df.select(
        "*",
        *[string_field(f).alias(f) for f in TX_STRING_FIELDS],
        number_text("amount").alias("amount_text"),
        parse_iso_timestamp(string_field("timestamp")).alias("ts"),
        _has_key("timestamp").alias("_has_timestamp"),
        (_json_type("timestamp") == "VOID").alias("_null_timestamp"),
        boolean_field("is_fraud").alias("_is_fraud"),
    )


def apply_defaults(decoded: DataFrame) -> DataFrame:
    """Fill omitted fields with the ledger defaults; explicit nulls stay null.

    ``currency`` defaults to EUR, ``timestamp`` to the broker time and
    ``is_fraud`` to false, as the ledger's column defaults do.
    """
    return decoded.select(
        "*",
        F.when(_has_key("currency"), F.col("currency")).otherwise(F.lit(DEFAULT_CURRENCY)).alias("currency_d"),
        F.when(_has_key("timestamp"), F.col("ts")).otherwise(F.col("broker_ts")).alias("timestamp"),
        F.when(_has_key("is_fraud"), F.col("_is_fraud")).otherwise(F.lit(False)).alias("is_fraud"),
        (~_has_key("currency")).alias("currency_defaulted"),
        (~_has_key("timestamp")).alias("timestamp_defaulted"),
    ).drop("currency").withColumnRenamed("currency_d", "currency")


def replay_id(value: Column) -> Column:
    """A UUID-shaped id derived only from the message bytes (MD5, 8-4-4-4-12).

    The same bytes always give the same id, so a replay of a message that had
    no id gets the id it got the first time.
    """
    h = F.md5(value)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def assign_tx_ids(decoded: DataFrame) -> DataFrame:
    """Give messages without a ``tx_id`` key a replay-stable id (``id_assigned``)."""
    missing = ~_has_key("tx_id")
    return decoded.withColumn("id_assigned", F.col("parsed") & missing).withColumn(
        "tx_id", F.when(F.col("parsed") & missing, replay_id(F.col("value"))).otherwise(F.col("tx_id"))
    )


def _fit(name: str, limit: int) -> tuple[Column, Column]:
    """(value cut to the limit when only spaces overflow, too-long flag)."""
    c = F.col(name)
    over = F.char_length(c) > F.lit(limit)
    excess = F.substring(c, limit + 1, 1 << 30)
    blank = excess.rlike("^ +$")
    return F.when(over & blank, F.substring(c, 1, limit)).otherwise(c), F.coalesce(over & ~blank, F.lit(False))


def conform_types(df: DataFrame) -> DataFrame:
    """Coerce decoded fields to the ledger types and flag what the ledger refuses.

    ``tx_id`` is lower-cased; ``amount`` is the written number rounded half away
    from zero to 2 places (exact decimal arithmetic, never via a double). Adds
    ``bad_tx_id, bad_amount, overflow, too_long``.
    """
    tx = F.lower(F.col("tx_id"))
    is_num = F.col("amount_text").rlike(NUMBER_PATTERN)
    amount = F.when(is_num, F.col("amount_text").try_cast("decimal(12,2)"))
    fitted = {name: _fit(name, limit) for name, limit in LEDGER_LENGTHS}
    out = df.withColumns(
        {
            "tx_id": tx,
            "bad_tx_id": tx.isNull() | ~tx.rlike(UUID_PATTERN),
            "amount": amount,
            "bad_amount": F.col("amount_text").isNotNull() & ~is_num,
            "overflow": F.coalesce(is_num & amount.isNull(), F.lit(False)),
            "too_long": F.array_compact(
                F.array(*[F.when(flag, F.lit(name)) for name, (_, flag) in fitted.items()])
            ),
        }
    )
    return out.withColumns({name: value for name, (value, _) in fitted.items()})


REASONS = [
    "not_json",
    "bad_tx_id",
    "null_client_id",
    "null_amount",
    "bad_amount",
    "overflow",
    "null_currency",
    "bad_timestamp",
]


def validate_rows(conformed: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted) and ``valid``; no row is dropped.

    A payload that is not a JSON object only gets ``not_json``; the other
    checks are the ledger's NOT NULL columns, the conform flags and one
    ``too_long_<column>`` per over-long text column.
    """
    p = F.col("parsed")
    checks = [
        F.when(~p, F.lit("not_json")),
        F.when(p & F.col("bad_tx_id"), F.lit("bad_tx_id")),
        F.when(p & F.col("client_id").isNull(), F.lit("null_client_id")),
        F.when(p & F.col("amount_text").isNull(), F.lit("null_amount")),
        F.when(p & F.col("bad_amount"), F.lit("bad_amount")),
        F.when(p & F.col("overflow"), F.lit("overflow")),
        F.when(p & F.col("currency").isNull(), F.lit("null_currency")),
        F.when(p & F.col("_has_timestamp") & F.col("ts").isNull(), F.lit("bad_timestamp")),
    ]
    reasons = F.array_sort(
        F.array_union(
            F.array_compact(F.array(*checks)),
            F.when(p, F.transform(F.col("too_long"), lambda c: F.concat(F.lit("too_long_"), c))).otherwise(
                F.array().cast("array<string>")
            ),
        )
    )
    return conformed.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


#: Values that senders are known to write wrongly, by column.
CORRECTIONS = {"currency": {"EURO": "EUR"}, "country": {"FRA": "FR"}}


def repair_fields(decoded: DataFrame, corrections: Mapping[str, Mapping[str, str]] = CORRECTIONS) -> DataFrame:
    """Mend what can be recovered: an unreadable time, known misspellings and several addresses in one field.

    The time becomes the broker's, a misspelt value the right one, and of addresses too long for the ledger the first is kept.
    """
    unreadable = F.col("_has_timestamp") & F.col("ts").isNull()
    _, too_long = _fit("ip_address", dict(LEDGER_LENGTHS)["ip_address"])
    mended = {c: F.when(unreadable, F.col("broker_ts")).otherwise(F.col(c)) for c in ("ts", "timestamp")}
    mended["ip_address"] = F.when(too_long, F.substring_index("ip_address", ",", 1)).otherwise(F.col("ip_address"))
    for column, right in corrections.items():
        known = F.create_map(*[F.lit(text) for pair in right.items() for text in pair])
        mended[column] = F.coalesce(F.try_element_at(known, F.col(column)), F.col(column))
    return decoded.withColumns(mended)


def validated_messages(messages: DataFrame, repair: Callable[[DataFrame], DataFrame] = lambda decoded: decoded) -> DataFrame:
    """The whole message pipeline: decode, defaults, ids, ``repair`` if given, conform, validate.

    Rows that are not JSON objects keep null fields. Internal columns stay on
    (``broker_ts``, ``raw``, flags) so later steps can order and quarantine.
    """
    df = conform_types(repair(assign_tx_ids(apply_defaults(decode_messages(messages)))))
    df = validate_rows(df)
    nulls_unless_parsed = ["tx_id", "client_id", "amount", "currency", "country", "merchant_cat", "ip_address", "timestamp"]
    return settle(drop_field_columns(df.withColumns({c: F.when(F.col("parsed"), F.col(c)) for c in nulls_unless_parsed})))


VALIDATED_COLUMNS = [
    "partition",
    "offset",
    "valid",
    "reasons",
    "tx_id",
    "client_id",
    "amount",
    "currency",
    "country",
    "merchant_cat",
    "ip_address",
    "timestamp",
]


def valid_transactions(messages: DataFrame) -> DataFrame:
    """Ledger-ready rows of a message DataFrame, with ``partition, offset, broker_ts``."""
    return valid_rows(validated_messages(messages))


def valid_rows(validated: DataFrame) -> DataFrame:
    """The ledger-ready rows among validated messages."""
    return validated.where("valid").select(
        "partition", "offset", "broker_ts", "tx_id", "client_id", "amount", "currency", "country",
        "merchant_cat", "ip_address", "timestamp", "timestamp_defaulted",
    )


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected messages with their reasons and the raw payload."""
    return validated.where(~F.col("valid")).select(
        "partition", "offset", "topic", "broker_ts", "reasons", "raw", "value"
    )


def decode_verdicts(feed: DataFrame) -> DataFrame:
    """Parse and validate reviewer verdict messages, one row per message.

    ``labeled_at`` falls back to the broker time when the key is omitted, so a
    replay of the same message gives the same verdict. Reasons: ``not_json``,
    ``bad_tx_id`` (present, non-null, not a UUID), ``null_is_fraud`` (absent,
    null or not a boolean), ``bad_labeled_at`` (present but null or not ISO-8601).
    """
    df = with_field_types(parse_payload(feed), ["tx_id", "labeled_by", "labeled_at", "is_fraud"])
    p = F.col("parsed")
    tx_text = text_field("tx_id")
    tx_lower = F.lower(tx_text)
    labeled = parse_iso_timestamp(string_field("labeled_at"))
    df = df.select(
        "*",
        F.when(_json_type("tx_id") == "STRING", tx_lower).alias("tx_id"),
        string_field("labeled_by").alias("labeled_by"),
        F.when(_has_key("labeled_at"), labeled).otherwise(F.col("broker_ts")).alias("labeled_at"),
        boolean_field("is_fraud").alias("is_fraud"),
        (tx_text.isNotNull() & ~F.coalesce(tx_lower.rlike(UUID_PATTERN) & (_json_type("tx_id") == "STRING"), F.lit(False))).alias("_bad_tx"),
        (_has_key("labeled_at") & labeled.isNull()).alias("_bad_at"),
    )
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(~p, F.lit("not_json")),
                F.when(p & F.col("_bad_tx"), F.lit("bad_tx_id")),
                F.when(p & F.col("is_fraud").isNull(), F.lit("null_is_fraud")),
                F.when(p & F.col("_bad_at"), F.lit("bad_labeled_at")),
            )
        )
    )
    df = df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    return settle(drop_field_columns(df.withColumns({c: F.when(p, F.col(c)) for c in ["tx_id", "labeled_by", "labeled_at", "is_fraud"]})))


def encode_messages(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Rows to Kafka-shaped messages: ``key`` and UTF-8 JSON ``value``.

    Nulls are written as JSON null, timestamps as ISO-8601 UTC with
    microseconds, NaN as null (JSON has no NaN), non-ASCII text as UTF-8.
    """
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    value = F.to_json(
        F.struct(*cols),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
    ).cast("binary")
    return df.select(
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"), value.alias("value"), *df.columns
    )
