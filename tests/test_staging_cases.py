"""Literal expectations for typing catalogue records.

The records below are made up for the test; they carry the dirty values a
catalogue feed is known to send.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from snapledger.plans.staging import normalize_prices, stage_models

RAW = "snapshot_date date, model_id string, raw_json string, source_file string, loaded_at timestamp"


def _raw(spark, records):
    rows = [(dt.date(2026, 9, 1), r.get("id") if isinstance(r, dict) and isinstance(r.get("id"), str) else "x/y",
             json.dumps(r) if not isinstance(r, str) else r, "landing/f.json",
             dt.datetime(2026, 9, 1, 13, 0)) for r in records]
    return spark.createDataFrame(rows, RAW)


def _one(spark, record):
    return stage_models(_raw(spark, [record])).collect()[0]


@pytest.mark.parametrize("prompt,completion,inp,out,variable,free", [
    ("0.00000015", "0.0000006", Decimal("0.15"), Decimal("0.6"), False, False),
    ("1.5e-7", "2.30000e-07", Decimal("0.15"), Decimal("0.23"), False, False),
    ("-1", "0.000001", None, Decimal("1"), True, False),
    ("-1", "-1", None, None, True, False),
    ("0", "0", Decimal("0"), Decimal("0"), False, True),
    ("0.00000000000049999999999", "0", Decimal("0"), Decimal("0"), False, False),
    ("0.0000000000005", "0", Decimal("0.000001"), Decimal("0"), False, False),
    ("n/a", "0", None, Decimal("0"), False, False),
    ("1000000", "0.5", None, Decimal("500000"), False, False),
    ("0.0000000000004999999999999999999999999999", "0", Decimal("0"), Decimal("0"), False, False),
    ("4999999999999999999999999999.9e-40", "1e-30", Decimal("0"), Decimal("0"), False, False),
    ("0.0000001234565", "0", Decimal("0.123457"), Decimal("0"), False, False),
])
def test_prices(spark, prompt, completion, inp, out, variable, free):
    r = _one(spark, {"id": "a/b", "pricing": {"prompt": prompt, "completion": completion}})
    assert r["input_price_per_1m_tokens"] == inp
    assert r["output_price_per_1m_tokens"] == out
    assert r["is_variable_pricing"] is variable
    assert r["is_free"] is free


def test_unquoted_and_missing_prices(spark):
    text = '{"id": "a/b", "pricing": {"prompt": 9e-8, "completion": 0.00000015}}'
    r = _one(spark, text)
    assert r["input_price_per_1m_tokens"] == Decimal("0.09")
    assert r["output_price_per_1m_tokens"] == Decimal("0.15")
    r = _one(spark, {"id": "a/b", "pricing": None})
    assert r["input_price_per_1m_tokens"] is None and r["is_free"] is False
    assert r["is_variable_pricing"] is False
    r = _one(spark, {"id": "a/b", "pricing": {"prompt": "-1"}})
    assert r["is_variable_pricing"] is True and r["output_price_per_1m_tokens"] is None


def test_text_fields(spark):
    r = _one(spark, {"id": "a/b", "name": {"en": "x"}, "architecture": {"modality": ["t"], "tokenizer": "Arbor"}})
    assert r["model_name"] is None and r["modality"] is None and r["tokenizer"] == "Arbor"
    r = _one(spark, {"id": "a/b", "name": "  Zoë Ñandú  "})
    assert r["model_name"] == "  Zoë Ñandú  "


@pytest.mark.parametrize("value,expected", [
    (128000, 128000), ("65536", 65536), (8192.5, None), ("big", None), (None, None), ("-5", -5),
    (" 12", None), ("1e5", None), (8192.0, None), ("+7", 7),
])
def test_context_length(spark, value, expected):
    assert _one(spark, {"id": "a/b", "context_length": value})["context_length"] == expected


def test_context_length_missing(spark):
    assert _one(spark, {"id": "a/b"})["context_length"] is None


@pytest.mark.parametrize("value,expected", [
    (True, True), (False, False), ("TRUE", True), ("False", False), ("yes", None), (1, None), (None, None),
])
def test_is_moderated(spark, value, expected):
    r = _one(spark, {"id": "a/b", "top_provider": {"is_moderated": value, "max_completion_tokens": 4096}})
    assert r["is_moderated"] is expected
    assert r["max_completion_tokens"] == 4096


def test_top_provider_not_an_object(spark):
    r = _one(spark, {"id": "a/b", "top_provider": 0, "context_length": 10})
    assert r["max_completion_tokens"] is None and r["is_moderated"] is None and r["context_length"] == 10


@pytest.mark.parametrize("value,expected", [
    (1700000000, dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("1700000000", dt.datetime(2023, 11, 14, 22, 13, 20)),
    (99999999999999, None), (None, None), ("soon", None), (1.7e9, None),
])
def test_created(spark, value, expected):
    assert _one(spark, {"id": "a/b", "created": value})["model_created_at"] == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-03-05", dt.date(2024, 3, 5)), ("2024-3-5", dt.date(2024, 3, 5)), ("2024-02-30", None),
    ("2024-02", None), ("unknown", None), (None, None),
])
def test_knowledge_cutoff(spark, value, expected):
    assert _one(spark, {"id": "a/b", "knowledge_cutoff": value})["knowledge_cutoff"] == expected


def test_keys_and_provider(spark):
    raw = spark.createDataFrame([
        (dt.date(2026, 9, 1), "Acme/Big/v2:free", "{}", None, None),
        (dt.date(2026, 9, 1), "solo", "{}", None, None),
    ], RAW)
    rows = {r["model_id"]: r for r in stage_models(raw).collect()}
    assert rows["Acme/Big/v2:free"]["provider"] == "Acme"
    assert rows["Acme/Big/v2:free"]["model_snapshot_id"] == "Acme/Big/v2:free|2026-09-01"
    assert rows["solo"]["provider"] == "solo"


def test_repeats_are_kept(spark):
    raw = _raw(spark, [{"id": "a/b"}, {"id": "a/b"}])
    assert stage_models(raw).count() == 2


def test_normalize_prices_examples(spark):
    raw = _raw(spark, [{"id": "a/b", "pricing": {"prompt": "1.5e-7", "completion": "-1"}}])
    r = normalize_prices(raw).collect()[0]
    assert r["prompt_text"] == "1.5e-7" and r["completion_text"] == "-1"
    assert r["input_price_per_1m_tokens"] == Decimal("0.15")
    assert r["output_price_per_1m_tokens"] is None and r["is_variable_pricing"] is True
