"""JSON structure of records, as-of joins over many ranges, and reads of single landing folders; rows are made up."""

import datetime as dt
import json
import random
from collections import defaultdict

from snapledger.operators.asof import last_event_before
from snapledger.operators.json_structure import field_types
from snapledger.plans import catalog_queries
from snapledger.sources.landing import read_landing_folder
from tests.compare import data_dir
from tests.rows import D, envelope, record

KINDS = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "list", int: "number", float: "number"}


def fields(value, above=""):
    for key, one in value.items() if isinstance(value, dict) else ():
        yield above + key, KINDS[type(one)]
        yield from fields(one, f"{above}{key}.")


def plain_field_types(rows):
    found = defaultdict(list)
    for text, day in rows:
        try:
            for field in set(fields(json.loads(text))):
                found[field].append(day)
        except json.JSONDecodeError:
            pass
    return {(*field, len(days), min(days), max(days)) for field, days in found.items()}


def test_fields_of_odd_records(spark):
    texts = ['{"a": 1, "b": {"c": null, "d": [{"e": 1}]}}', '{"b": {"d": [], "c": null}, "a": 2}', '{"a": 1.5, "a": "x"}', '{"a.b": 1, "a": {"b": 2}}',
             '{"A": true, " a": {}, "\\u00e9`<": {"x: STRING": 0}}', "[1]", '"a"', '{"a": 1} x', "{'a': 1}", "", "{}"]
    rows = [(text, D[k % 3]) for k, text in enumerate(texts)] * 2 + [(None, D[0])]
    got = field_types(spark, spark.createDataFrame(rows, "r string, day date"), "r", "day")
    assert set(map(tuple, got.collect())) == plain_field_types([row for row in rows if row[0]])
    assert field_types(spark, spark.createDataFrame([], "r string, day date"), "r", "day").count() == 0


def test_fields_of_the_catalogue(spark):
    rows = catalog_queries.raw_table(spark, data_dir("odd")).select("raw_json", "snapshot_date").collect()
    assert set(map(tuple, catalog_queries.record_schema_drift(spark, data_dir("odd")).collect())) == plain_field_types(rows)


def test_last_event_over_many_ranges(spark):
    rng = random.Random(6)
    start = dt.date(2026, 1, 1)
    days = [start + dt.timedelta(days=k) for k in range(300)]
    events = [(key, day, n) for key in ("hot", "b", "c") for n, day in enumerate(sorted(rng.sample(days[50:], 3 if key == "b" else 40)))]
    probes = [(n, rng.choice(["hot"] * 8 + ["b", "c", "none", None]), rng.choice([*days, None])) for n in range(4000)]
    probes += [(4000 + n, "hot", days[-1]) for n in range(2000)]  # one key and day holds a third
    found = last_event_before(spark, spark.createDataFrame(probes, "id int, key string, day date").repartition(5),
                              spark.createDataFrame(events, "key string, since date, n int"), "key", "day", "since").collect()
    expected = {}
    for n, key, day in probes:
        past = [event for event in events if event[0] == key and day and event[1] <= day]
        expected[n] = max(past, key=lambda event: event[1]) if past else None
    assert {row["id"]: row["event"] and tuple(row["event"]) for row in found} == expected
    assert len(found) == len(probes)


def test_one_landed_day_reads_one_folder(spark, tmp_path):
    for day in D[:3]:
        (tmp_path / f"snapshot_date={day}").mkdir()
        (tmp_path / f"snapshot_date={day}/models.json").write_text(envelope([record("a/m")]))
    files = read_landing_folder(spark, str(tmp_path), D[1], D[1])
    assert [row["file_path"] for row in files.collect()] == [f"snapshot_date={D[1]}/models.json"]
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
