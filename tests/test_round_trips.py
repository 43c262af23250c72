"""Records re-serialised by the landing jobs parse back to the landed elements."""

import json

from snapledger.plans import catalog_queries as q
from snapledger.plans.staging import stage_models
from snapledger.sources.landing import LANDING_ENVELOPE_CTES
from tests.compare import data_dir, duckdb_rows

ELEMENTS_SQL = "with " + LANDING_ENVELOPE_CTES + """
select source_file, record_index, snapshot_date, model_id, cast(rec as varchar) as rec from recs2
"""


def _elements(folder):
    _, rows = duckdb_rows(folder, ELEMENTS_SQL)
    return {(r[0], r[1]): (r[2], r[3], json.loads(r[4])) for r in rows}


def test_envelope_explode_round_trip(spark):
    folder = data_dir("odd")
    want = _elements(folder)
    got = {(r["source_file"], r["record_index"]): (r["snapshot_date"], r["model_id"], json.loads(r["raw_json"]))
           for r in q.envelope_explode(spark, folder).collect()}
    assert got == want


def test_landing_record_lines_round_trip(spark):
    folder = data_dir("sf0.01")
    elements = _elements(folder)
    landed_days = {r["snapshot_date"] for r in q.check_min_volume(spark, folder).collect() if r["passed"]}
    bad = {r["snapshot_date"] for r in q.check_envelope(spark, folder).collect()}
    bad |= {r["snapshot_date"] for r in q.check_required_fields(spark, folder).collect()}
    keep = landed_days - bad
    want = sorted((d, f, json.dumps(e, sort_keys=True)) for (f, _), (d, _, e) in elements.items() if d in keep)
    lines = q.landing_record_lines(spark, folder).collect()
    got = sorted((r["snapshot_date"], r["source"], json.dumps(json.loads(r["raw_json"]), sort_keys=True))
                 for r in lines)
    assert got == want
    assert len({r["ingested_at"] for r in lines}) == 1


def test_normalize_prices_agrees_with_staging(spark):
    folder = data_dir("odd")
    cols = ["snapshot_date", "model_id", "input_price_per_1m_tokens", "output_price_per_1m_tokens",
            "is_variable_pricing", "is_free"]
    a = sorted(map(tuple, q.normalize_prices(spark, folder).select(*cols).collect()))
    b = sorted(map(tuple, stage_models(q.raw_table(spark, folder)).select(*cols).collect()))
    assert a == b
