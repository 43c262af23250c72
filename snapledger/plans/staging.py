"""Staging: typed columns from the raw catalogue records.

The raw table holds one row per model per loaded day with the model's whole
catalogue record as JSON text.  Staging parses each record once and reads the
fields the marts need, with exact per-million prices and pricing flags.  It
keeps every raw row, repeats included, so the quality checks can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapledger.functions import (
    epoch_seconds_to_timestamp,
    is_free_pricing,
    is_variable_pricing,
    json_integer_text,
    json_loose_text,
    json_scalar_text,
    json_string_array,
    per_million,
    provider_of,
    safe_bigint,
    safe_boolean,
    safe_decimal,
    safe_ymd_date,
)
from snapledger.session import let_last_key_win

RAW_COLUMNS = ("snapshot_date", "model_id", "raw_json", "source_file", "loaded_at")
RAW_SCHEMA = (
    "snapshot_date date, model_id string, raw_json string, "
    "source_file string, loaded_at timestamp"
)

STAGING_COLUMNS = (
    "model_snapshot_id", "snapshot_date", "model_id", "provider", "model_name",
    "model_created_at", "knowledge_cutoff", "context_length", "max_completion_tokens",
    "modality", "input_modalities", "output_modalities", "tokenizer", "is_moderated",
    "loaded_at", "input_price_per_1m_tokens", "output_price_per_1m_tokens",
    "is_variable_pricing", "is_free",
)

# Columns a history version tracks: a change in any of them opens a version.
TRACKED_COLUMNS = (
    "input_price_per_1m_tokens",
    "output_price_per_1m_tokens",
    "context_length",
    "max_completion_tokens",
    "is_variable_pricing",
)


# Staging in three steps of named SQL expressions; each may use the names of the steps before it.
_PARSED = {"_rec": "try_parse_json(raw_json)"}
_PRICES = {
    "_prompt_text": json_scalar_text("_rec", "$.pricing.prompt"),
    "_completion_text": json_scalar_text("_rec", "$.pricing.completion"),
}
_PER_TOKEN = {"_prompt": safe_decimal("_prompt_text"), "_completion": safe_decimal("_completion_text")}
_CLEAN_PRICES = {
    "input_price_per_1m_tokens": per_million("_prompt_text", "_prompt"),
    "output_price_per_1m_tokens": per_million("_completion_text", "_completion"),
    "is_variable_pricing": is_variable_pricing("_prompt", "_completion"),
    "is_free": is_free_pricing("_prompt", "_completion"),
}
_STAGING = {
    "model_snapshot_id": "concat(model_id, '|', cast(snapshot_date as string))",
    "snapshot_date": "snapshot_date",
    "model_id": "model_id",
    "provider": provider_of("model_id"),
    "model_name": json_scalar_text("_rec", "$.name"),
    "model_created_at": epoch_seconds_to_timestamp(json_integer_text("_rec", "$.created")),
    "knowledge_cutoff": safe_ymd_date(json_loose_text("_rec", "$.knowledge_cutoff")),
    "context_length": safe_bigint(json_integer_text("_rec", "$.context_length")),
    "max_completion_tokens": safe_bigint(json_integer_text("_rec", "$.top_provider.max_completion_tokens")),
    "modality": json_scalar_text("_rec", "$.architecture.modality"),
    "input_modalities": json_string_array("_rec", "$.architecture.input_modalities"),
    "output_modalities": json_string_array("_rec", "$.architecture.output_modalities"),
    "tokenizer": json_scalar_text("_rec", "$.architecture.tokenizer"),
    "is_moderated": safe_boolean(json_loose_text("_rec", "$.top_provider.is_moderated")),
    "loaded_at": "loaded_at",
    **_CLEAN_PRICES,
}


def _named(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} as {name}" for name, expression in expressions.items()]


def staging_view_text(raw: str) -> str:
    """SQL text of ``stage_models`` over the table, path or subquery ``raw``."""
    query = raw
    for step in (_PARSED, _PRICES, _PER_TOKEN):
        query = f"(select *, {', '.join(_named(step))} from {query})"
    return f"select {', '.join(_named(_STAGING))} from {query}"


def _with_prices(raw: DataFrame) -> DataFrame:
    """Add the parsed record and the prices per token."""
    let_last_key_win(raw.sparkSession)
    for step in (_PARSED, _PRICES, _PER_TOKEN):
        raw = raw.selectExpr("*", *_named(step))
    return raw


def stage_models(raw: DataFrame, keep_record: bool = False, record_key: bool = False) -> DataFrame:
    """Type every raw row into the 19 staging columns, dropping no rows.

    With ``keep_record`` the raw JSON text is kept as a 20th column,
    ``raw_json``.  With ``record_key`` two small columns stand in for it:
    ``_record_hash`` (xxhash64 of the text) and ``_record_len`` (its length),
    which tell repeated rows of a day apart without carrying the text.
    """
    extra = ["raw_json"] if keep_record else []
    if record_key:
        extra += ["xxhash64(raw_json) as _record_hash", "cast(length(raw_json) as bigint) as _record_len"]
    return _with_prices(raw).selectExpr(*_named(_STAGING), *extra)


def normalize_prices(raw: DataFrame) -> DataFrame:
    """Raw per-token price text beside the exact per-million prices and flags."""
    return _with_prices(raw.select("snapshot_date", "model_id", "raw_json")).selectExpr(
        "snapshot_date", "model_id", "_prompt_text as prompt_text", "_completion_text as completion_text", *_named(_CLEAN_PRICES)
    )


# DuckDB statement of what stage_models returns, over a view ``model_snapshots``.
# It is an independent formulation used to test the Spark plan.
STAGE_MODELS_SQL = r"""
with src as (
    select *,
        case when json_type(raw_json, '$.name') not in ('OBJECT', 'ARRAY')
             then json_extract_string(raw_json, '$.name') end as j_name,
        json_extract_string(raw_json, '$.created') as j_created,
        json_extract_string(raw_json, '$.knowledge_cutoff') as j_cutoff,
        json_extract_string(raw_json, '$.context_length') as j_ctx,
        json_extract_string(raw_json, '$.top_provider.max_completion_tokens') as j_mct,
        case when json_type(raw_json, '$.architecture.modality') not in ('OBJECT', 'ARRAY')
             then json_extract_string(raw_json, '$.architecture.modality') end as j_modality,
        case when json_type(raw_json, '$.architecture.input_modalities') = 'ARRAY'
             then cast(json_extract(raw_json, '$.architecture.input_modalities') as varchar[]) end as j_in,
        case when json_type(raw_json, '$.architecture.output_modalities') = 'ARRAY'
             then cast(json_extract(raw_json, '$.architecture.output_modalities') as varchar[]) end as j_out,
        case when json_type(raw_json, '$.architecture.tokenizer') not in ('OBJECT', 'ARRAY')
             then json_extract_string(raw_json, '$.architecture.tokenizer') end as j_tok,
        json_extract_string(raw_json, '$.top_provider.is_moderated') as j_mod,
        try_cast(json_extract_string(raw_json, '$.pricing.prompt') as decimal(38, 24)) as p0,
        try_cast(json_extract_string(raw_json, '$.pricing.completion') as decimal(38, 24)) as c0
    from model_snapshots
), typed as (
    select *,
        case when abs(p0) < 1000000 then p0 end as p,
        case when abs(c0) < 1000000 then c0 end as c,
        case when regexp_full_match(j_created, '[+-]?[0-9]+') then try_cast(j_created as bigint) end as created_s
    from src
)
select
    model_id || '|' || strftime(snapshot_date, '%Y-%m-%d') as model_snapshot_id,
    snapshot_date,
    model_id,
    split_part(model_id, '/', 1) as provider,
    j_name as model_name,
    case when created_s between -62135596800 and 253402300799
         then make_timestamp(created_s * 1000000) end as model_created_at,
    case when regexp_full_match(j_cutoff, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         then cast(try_strptime(j_cutoff, '%Y-%m-%d') as date) end as knowledge_cutoff,
    case when regexp_full_match(j_ctx, '[+-]?[0-9]+') then try_cast(j_ctx as bigint) end as context_length,
    case when regexp_full_match(j_mct, '[+-]?[0-9]+') then try_cast(j_mct as bigint) end as max_completion_tokens,
    j_modality as modality,
    j_in as input_modalities,
    j_out as output_modalities,
    j_tok as tokenizer,
    case lower(j_mod) when 'true' then true when 'false' then false end as is_moderated,
    loaded_at,
    cast(case when p >= 0 then round(p * 1000000, 6) end as decimal(18, 6)) as input_price_per_1m_tokens,
    cast(case when c >= 0 then round(c * 1000000, 6) end as decimal(18, 6)) as output_price_per_1m_tokens,
    coalesce(p < 0 or c < 0, false) as is_variable_pricing,
    coalesce(p = 0 and c = 0, false) as is_free
from typed
"""


# The staging statement with the record text kept, for statements that must
# break ties between repeated rows of a day.
STAGED_WITH_RECORD_SQL = STAGE_MODELS_SQL.replace(
    "coalesce(p = 0 and c = 0, false) as is_free\n", "coalesce(p = 0 and c = 0, false) as is_free, raw_json\n"
)
