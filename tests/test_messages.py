"""Decoding, defaults, ids, type conformance and validation of raw messages.

The payloads below are made up for the tests, including the deliberately
broken ones (truncated JSON, invalid UTF-8, wrong types).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlane.operators import messages as M
from fraudlane.sources.tables import MESSAGE_SCHEMA, read_table

BROKER = dt.datetime(2025, 9, 3, 12, 0, 0)
TX = "0f8e1c2a-3b4d-4e5f-8a9b-0c1d2e3f4a5b"


def full(**over):
    base = {
        "tx_id": f'"{TX}"',
        "client_id": '"C0000000001"',
        "amount": "12.50",
        "currency": '"EUR"',
        "country": '"FR"',
        "merchant_cat": '"food"',
        "ip_address": '"10.0.0.1"',
        "timestamp": '"2025-09-03T11:59:00.123456"',
    }
    base.update(over)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in base.items() if v is not None) + "}"


def frame(spark, payloads):
    rows = [(0, i, "transactions-raw", BROKER, None, p if isinstance(p, (bytes, type(None))) else p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_decode_keeps_every_row_and_marks_bad_payloads(spark):
    payloads = [full(), None, b"", b'\xff\xfe{"a": 1}', '{"tx_id": "x"', "[1, 2]", full(client_id="123")]
    out = by_offset(M.decode_messages(frame(spark, payloads)))
    assert len(out) == len(payloads)
    assert out[0]["parsed"] and out[0]["tx_id"] == TX and out[0]["amount_text"] == "12.50"
    assert out[0]["ts"] == dt.datetime(2025, 9, 3, 11, 59, 0, 123456)
    assert out[0]["keys"] == sorted(["tx_id", "client_id", "amount", "currency", "country", "merchant_cat", "ip_address", "timestamp"])
    assert out[1]["parsed"] is False and out[1]["raw"] is None
    assert out[2]["parsed"] is False and out[2]["keys"] == []
    assert out[3]["parsed"] is False and out[3]["raw"] is None  # invalid UTF-8
    assert out[4]["parsed"] is False and out[4]["raw"] == '{"tx_id": "x"'
    assert out[5]["parsed"] is False
    assert out[6]["client_id"] is None  # a number is not a string


def test_timestamps_with_offsets_are_converted_to_utc(spark):
    payloads = [full(timestamp='"2025-09-03T10:00:00+02:00"'), full(timestamp='"2025-09-03T08:00:00Z"'),
                full(timestamp='"2025-09-03T08:00:00"'), full(timestamp='"bad"'), full(timestamp="null")]
    out = by_offset(M.decode_messages(frame(spark, payloads)))
    assert out[0]["ts"] == out[1]["ts"] == out[2]["ts"] == dt.datetime(2025, 9, 3, 8, 0, 0)
    assert out[3]["ts"] is None and out[4]["ts"] is None


def test_amount_text_is_exactly_as_written(spark):
    payloads = [full(amount="17.730"), full(amount="48.0"), full(amount='"74.12"'), full(amount="100000000002.8")]
    out = by_offset(M.decode_messages(frame(spark, payloads)))
    assert [out[i]["amount_text"] for i in range(4)] == ["17.730", "48.0", "74.12", "100000000002.8"]


def test_defaults_fill_only_omitted_keys(spark):
    payloads = [full(currency=None, timestamp=None), full(currency="null", timestamp="null"), full()]
    out = by_offset(M.apply_defaults(M.decode_messages(frame(spark, payloads))))
    assert out[0]["currency"] == "EUR" and out[0]["currency_defaulted"]
    assert out[0]["timestamp"] == BROKER and out[0]["timestamp_defaulted"]
    assert out[1]["currency"] is None and not out[1]["currency_defaulted"]
    assert out[1]["timestamp"] is None and not out[1]["timestamp_defaulted"]
    assert out[2]["currency"] == "EUR" and not out[2]["currency_defaulted"] and out[2]["is_fraud"] is False


def test_replay_ids_depend_only_on_bytes(spark):
    no_id = full(tx_id=None)
    other = full(tx_id=None, amount="13.00")
    out = M.assign_tx_ids(M.decode_messages(frame(spark, [no_id, no_id, other, full()]))).collect()
    ids = {r["offset"]: r["tx_id"] for r in out}
    assert ids[0] == ids[1] != ids[2]
    assert ids[3] == TX
    import re

    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", ids[0])


@pytest.mark.parametrize(
    "amount,expected,bad,overflow",
    [
        ("10.005", Decimal("10.01"), False, False),
        ("-16.475", Decimal("-16.48"), False, False),
        ("10.085", Decimal("10.09"), False, False),
        ('"74.12"', Decimal("74.12"), False, False),
        ('"abc"', None, True, False),
        ("9999999999.994", Decimal("9999999999.99"), False, False),
        ("9999999999.995", None, False, True),
        ("100000000002.8", None, False, True),
        ("1e16", None, False, True),
    ],
)
def test_amounts_round_half_away_from_zero(spark, amount, expected, bad, overflow):
    df = M.conform_types(M.assign_tx_ids(M.apply_defaults(M.decode_messages(frame(spark, [full(amount=amount)])))))
    r = df.collect()[0]
    assert (r["amount"], r["bad_amount"], r["overflow"]) == (expected, bad, overflow)


def test_too_long_values_and_space_padding(spark):
    padded = '"' + "C0000000001" + " " * 60 + '"'
    payloads = [full(client_id=padded, country='"FRA"', currency='"EURO"', tx_id=f'"{TX.upper()}"')]
    r = M.conform_types(M.assign_tx_ids(M.apply_defaults(M.decode_messages(frame(spark, payloads))))).collect()[0]
    assert r["client_id"] == ("C0000000001" + " " * 39)  # cut to 50, only spaces overflowed
    assert r["too_long"] == ["currency", "country"]
    assert r["tx_id"] == TX and not r["bad_tx_id"]


def test_validation_reasons_are_sorted_and_nothing_is_lost(spark):
    payloads = [
        full(),
        None,
        full(tx_id='"uuid"', country='"FRA"'),
        full(client_id="null", amount=None, currency="null"),
        full(timestamp='"bad"'),
        full(amount='"x"'),
    ]
    v = M.validated_messages(frame(spark, payloads))
    out = by_offset(v)
    assert out[0]["valid"] and out[0]["reasons"] == []
    assert out[1]["reasons"] == ["not_json"]
    assert out[2]["reasons"] == ["bad_tx_id", "too_long_country"]
    assert out[3]["reasons"] == ["null_amount", "null_client_id", "null_currency"]
    assert out[4]["reasons"] == ["bad_timestamp"]
    assert out[5]["reasons"] == ["bad_amount"]
    assert v.count() == len(payloads)
    assert v.where("valid").count() + v.where("not valid").count() == len(payloads)


def test_verdict_messages(spark):
    payloads = [
        '{"tx_id": "%s", "labeled_by": "senior", "labeled_at": "2025-09-03T10:00:00", "is_fraud": true}' % TX.upper(),
        '{"tx_id": "%s", "labeled_by": "rev.1", "is_fraud": false}' % TX,
        '{"tx_id": "nope", "labeled_by": "rev.1", "is_fraud": "yes"}',
        '{"tx_id": null, "labeled_by": "rev.2", "labeled_at": "bad", "is_fraud": true}',
        '{"tx_id": "%s"' % TX,
    ]
    out = by_offset(M.decode_verdicts(frame(spark, payloads)))
    assert out[0]["valid"] and out[0]["tx_id"] == TX and out[0]["is_fraud"] is True
    assert out[1]["valid"] and out[1]["labeled_at"] == BROKER
    assert out[2]["reasons"] == ["bad_tx_id", "null_is_fraud"]
    assert out[3]["reasons"] == ["bad_labeled_at"] and out[3]["tx_id"] is None
    assert out[4]["reasons"] == ["not_json"]


def test_encoded_messages_decode_back(spark):
    rows = [(TX, "C1", dt.datetime(2025, 9, 3, 1, 2, 3, 456789), float("nan"), "VÉRIFIER", "rules-v1"),
            ("a" * 8 + "-0000-0000-0000-" + "0" * 12, None, None, 0.35, None, "rules-v1")]
    df = spark.createDataFrame(rows, "tx_id string, client_id string, timestamp timestamp, score double, decision string, model_version string")
    msgs = M.encode_messages(df)
    schema = "tx_id string, client_id string, timestamp string, score double, decision string, model_version string"
    back = msgs.select(F.from_json(F.col("value").cast("string"), schema).alias("j")).select("j.*").collect()
    got = {r["tx_id"]: r for r in back}
    assert got[TX]["score"] is None and got[TX]["decision"] == "VÉRIFIER"
    assert got[TX]["timestamp"] == "2025-09-03T01:02:03.456789Z"
    other = got["a" * 8 + "-0000-0000-0000-" + "0" * 12]
    assert other["client_id"] is None and other["score"] == 0.35
    raw = msgs.select(F.col("value").cast("string")).collect()[1][0]
    assert '"client_id":null' in raw


def test_a_payload_is_parsed_once(spark, sf001):
    messages = read_table(spark, sf001, "tx_messages")
    for decode in (M.validated_messages, M.decode_verdicts):
        assert decode(messages)._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
