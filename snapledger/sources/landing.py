"""The landing area: envelope files of one catalogue snapshot each.

A landed file's body is a JSON document ``{"data": [record, ...]}``; a day's
snapshot is the union of the records of all its files.  Bodies are parsed
once into a VARIANT; records are exploded from it with their position, and
each record's JSON text keeps every field, unknown ones included.

Files are read as a table of (file_path, snapshot_date, landed_at, body).  A
single document cannot be split across tasks, so large days should arrive as
many files; records are then spread over the cluster by the explode.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.json_fields import json_scalar_text, parse_single
from snapledger.session import let_last_key_win

ENVELOPE_PROBLEMS = ("invalid_json", "not_object", "no_data", "data_not_list")
# Fewest records a day's snapshot may hold before it is rejected.
MIN_RECORDS_PER_DAY = 50
# Bodies up to this size surely fit one VARIANT.
WHOLE_BYTES = 16 << 20


class MissingLandingDays(ValueError):
    """Raised when requested days have no landed file."""


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_days(first_day, last_day) -> list[dt.date]:
    a, b = _as_date(first_day), _as_date(last_day)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def files_of_days(files: DataFrame, first_day, last_day) -> DataFrame:
    """Landed files of days ``first_day``..``last_day``.

    Fails with ``MissingLandingDays`` naming every requested day without a file.
    """
    a, b = F.lit(_as_date(first_day)), F.lit(_as_date(last_day))
    in_range = files.where(F.col("snapshot_date").between(a, b))
    present = {r[0] for r in in_range.select("snapshot_date").distinct().collect()}
    missing = [d for d in calendar_days(first_day, last_day) if d not in present]
    if missing:
        raise MissingLandingDays("no landed file for " + ", ".join(d.isoformat() for d in missing))
    return in_range


def landing_scan(files: DataFrame, first_day, last_day) -> DataFrame:
    """Paths and unchanged bodies of the landed files of a range of days, each of which must have one."""
    return files_of_days(files, first_day, last_day).select("file_path", "snapshot_date", "body")


def read_landing_folder(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    """Landed JSON files in the ``snapshot_date=YYYY-MM-DD`` folders below ``root``, one row per file.

    ``file_path`` is the path below ``root`` and ``landed_at`` the file's modification time.  With
    ``first_day`` and ``last_day`` only the folders of those days are read, and a day without a file is an error.
    """
    below = re.sub(r"^\w+:(//[^/]*)?", "", root).rstrip("/") + "/"
    found = spark.read.format("binaryFile").load(root)
    day = F.col("snapshot_date").cast("string").try_cast("date")
    files = found.where(day.isNotNull()).select(
        F.substring_index("path", below, -1).alias("file_path"), day.alias("snapshot_date"),
        F.col("modificationTime").alias("landed_at"), F.col("content").cast("string").alias("body"))
    return files if first_day is None and last_day is None else files_of_days(files, first_day, last_day)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _whole_envelope(body: str) -> Column:
    """Problem and records of a body that is parsed in one go.

    A record list shows that a body is valid.  Only others have their type looked up, which reads a whole document.
    """
    def describe(doc: Column, records: Column) -> Column:
        problem = (
            F.when(records.isNotNull(), None)
            .when(doc.isNull(), ENVELOPE_PROBLEMS[0])
            .when(~F.schema_of_variant(doc).startswith("OBJECT"), ENVELOPE_PROBLEMS[1])
            .when(F.coalesce(F.schema_of_variant(F.try_variant_get(doc, "$.data", "variant")) == "VOID", F.lit(True)), ENVELOPE_PROBLEMS[2])
            .otherwise(ENVELOPE_PROBLEMS[3])
        )
        return F.struct(problem.alias("problem"), records.alias("records"))

    return _once(F.expr(parse_single(body)), lambda doc: _once(
        F.try_variant_get(doc, "$.data", "array<variant>"), lambda records: describe(doc, records)))


def _envelope_by_record(body: Column) -> Column:
    """The same for a body of any size, from which each record is parsed by itself, as strictly."""
    mark, strict = F.md5(body), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')),
                       "array<struct<data: array<variant>, end: string>>", strict)
    records, data = F.get(both, F.lit(0))["data"], F.get_json_object(body, "$.data")
    is_one = F.coalesce(F.get(both, F.lit(1))["end"] == mark, F.lit(False))
    other = F.get_json_object(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "$[1]") == mark
    problem = (
        F.when(~body.rlike(r"^\s*\{") & other, ENVELOPE_PROBLEMS[1])
        .when(~is_one | (records.isNull() & (data.startswith("[") | F.get_json_object(body, "$").isNull())), ENVELOPE_PROBLEMS[0])
        .when(data.isNull(), ENVELOPE_PROBLEMS[2])
        .when(records.isNull(), ENVELOPE_PROBLEMS[3])
    )
    return F.struct(problem.alias("problem"), F.when(problem.isNull(), records).alias("records"))


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Files with their envelope problem (NULL if valid) and record list.

    A body of more than ``WHOLE_BYTES`` may not fit one VARIANT, so its records are parsed one by one.
    """
    let_last_key_win(files.sparkSession)
    body = F.col("body")
    parsed = F.when(F.octet_length(body) <= WHOLE_BYTES, _whole_envelope("body")).otherwise(_envelope_by_record(body))
    return files.withColumn("_parsed", parsed).withColumns(
        {"_records": F.col("_parsed.records"), "envelope_problem": F.col("_parsed.problem")}).drop("_parsed")


def landed_records(files: DataFrame) -> DataFrame:
    """One row per record of every valid envelope, and one without ``record_index`` per file that gives no record.

    Columns: snapshot_date, source_file, landed_at, envelope_problem, record_index, model_id, raw_json,
    _record (the VARIANT, for further checks).
    """
    rec = parse_envelopes(files).select(
        "snapshot_date", F.col("file_path").alias("source_file"), "landed_at", "envelope_problem",
        F.posexplode_outer("_records").alias("record_index", "_record"),
    )
    return rec.select(
        "snapshot_date", "source_file", "landed_at", "envelope_problem",
        F.col("record_index").cast("bigint").alias("record_index"),
        F.expr(json_scalar_text("_record", "$.id")).alias("model_id"),
        F.to_json(F.col("_record")).alias("raw_json"),
        "_record",
    )


def envelope_records(files: DataFrame) -> DataFrame:
    """One row per record of every valid envelope: the columns of ``landed_records`` without the problem."""
    # Dropping the rows of files without records here, and not their files before, spares a second parse, as a
    # condition on parsed columns would be checked on the text.
    return landed_records(files).where(F.col("record_index").isNotNull()).drop("envelope_problem")


def _falsy(node: Column) -> Column:
    """True when a JSON value is missing, null, '', false, 0, [] or {}."""
    kind = F.schema_of_variant(node)
    text = F.to_json(node)
    number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        node.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (F.try_variant_get(node, "$", "string") == ""))
        | ((kind == "BOOLEAN") & (text == "false"))
        | (number & (F.try_variant_get(node, "$", "double") == 0))
        | (kind.startswith("ARRAY") & (text == "[]"))
        | (kind.startswith("OBJECT") & (text == "{}"))
    )


def record_problem(records: DataFrame) -> Column:
    """'missing_id', 'missing_pricing' or NULL for a row of ``envelope_records``."""
    r = F.col("_record")
    id_node = F.variant_get(r, "$.id", "variant")
    has_pricing_key = F.variant_get(r, "$.pricing", "variant").isNotNull()
    return (
        F.when(_falsy(id_node), F.lit("missing_id"))
        .when(~has_pricing_key, F.lit("missing_pricing"))
    )


def check_envelope(files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON object with a ``data`` list, with the first problem."""
    return parse_envelopes(files).where(F.col("envelope_problem").isNotNull()).select(
        "file_path", "snapshot_date", F.col("envelope_problem").alias("problem"))


def check_min_volume(files: DataFrame, minimum: int = MIN_RECORDS_PER_DAY) -> DataFrame:
    """Records per landed day (bad files add 0); days below ``minimum`` fail."""
    env = parse_envelopes(files)
    n = F.coalesce(F.size("_records"), F.lit(0))
    per_day = env.groupBy("snapshot_date").agg(
        F.sum(F.when(F.col("envelope_problem").isNull(), n).otherwise(0)).cast("bigint").alias("record_count"))
    return per_day.withColumn("passed", F.col("record_count") >= minimum)


def check_required_fields(files: DataFrame) -> DataFrame:
    """Records without a usable id or without the ``pricing`` key."""
    rec = envelope_records(files)
    return rec.select("source_file", "record_index", "snapshot_date",
                      record_problem(rec).alias("problem")).where(F.col("problem").isNotNull())


def distinct_ids(model_id: Column) -> Column:
    """Distinct ids of a group, a NULL id counted as one more value."""
    return F.count_distinct(model_id) + F.max(model_id.isNull().cast("int"))


def check_duplicate_keys(files: DataFrame) -> DataFrame:
    """Per day with records: records minus distinct ids; any repeat fails the day."""
    rec = envelope_records(files)
    per_day = rec.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("record_count"),
        distinct_ids(F.col("model_id")).cast("bigint").alias("distinct_ids"),
    )
    dup = (F.col("record_count") - F.col("distinct_ids")).cast("bigint")
    return per_day.select("snapshot_date", "record_count", "distinct_ids", dup.alias("duplicate_count"),
                          (dup == 0).alias("passed"))


# DuckDB statements of the landing checks over a view ``catalog_files``.
_ENVELOPE_SQL = r"""
env as (
    select file_path, snapshot_date, landed_at, body,
        case when not json_valid(body) then 'invalid_json'
             when json_type(body) <> 'OBJECT' then 'not_object'
             when json_type(body, '$.data') is null or json_type(body, '$.data') = 'NULL' then 'no_data'
             when json_type(body, '$.data') <> 'ARRAY' then 'data_not_list' end as problem
    from catalog_files
),
recs as (
    select snapshot_date, file_path as source_file,
        cast(generate_subscripts(arr, 1) - 1 as bigint) as record_index, unnest(arr) as rec
    from (select *, cast(json_extract(body, '$.data') as json[]) as arr from env where problem is null)
),
recs2 as (
    select *, json_type(rec, '$.id') as id_type,
        case when json_type(rec, '$.id') not in ('OBJECT', 'ARRAY')
             then json_extract_string(rec, '$.id') end as model_id
    from recs
)
"""

CHECK_ENVELOPE_SQL = "with " + _ENVELOPE_SQL + """
select file_path, snapshot_date, problem from env where problem is not null
"""

CHECK_MIN_VOLUME_SQL = "with " + _ENVELOPE_SQL + """
select snapshot_date, n as record_count, n >= 50 as passed from (
    select snapshot_date, cast(sum(case when problem is null
        then json_array_length(body, '$.data') else 0 end) as bigint) as n
    from env group by snapshot_date)
"""

LANDING_ENVELOPE_CTES = _ENVELOPE_SQL

# Failing records (source_file, record_index, snapshot_date, problem) over ``recs2``.
REQUIRED_FIELDS_BODY = """
select source_file, record_index, snapshot_date, problem from (
    select *, case
        when json_type(rec) <> 'OBJECT' or id_type is null or id_type = 'NULL'
            or (id_type = 'VARCHAR' and json_extract_string(rec, '$.id') = '')
            or (id_type = 'BOOLEAN' and json_extract_string(rec, '$.id') = 'false')
            or (id_type in ('UBIGINT', 'BIGINT', 'DOUBLE') and try_cast(json_extract_string(rec, '$.id') as double) = 0)
            or (id_type = 'ARRAY' and json_array_length(rec, '$.id') = 0)
            or (id_type = 'OBJECT' and len(json_keys(rec, '$.id')) = 0) then 'missing_id'
        when not list_contains(json_keys(rec), 'pricing') then 'missing_pricing' end as problem
    from recs2)
where problem is not null
"""

CHECK_REQUIRED_FIELDS_SQL = "with " + _ENVELOPE_SQL + REQUIRED_FIELDS_BODY

CHECK_DUPLICATE_KEYS_SQL = "with " + _ENVELOPE_SQL + """
select snapshot_date, record_count, distinct_ids, record_count - distinct_ids as duplicate_count,
    record_count = distinct_ids as passed
from (select snapshot_date, cast(count(*) as bigint) as record_count,
        cast(count(distinct model_id) + max(case when model_id is null then 1 else 0 end) as bigint)
            as distinct_ids
      from recs2 group by snapshot_date)
"""

LANDING_SCAN_SQL = """
select file_path, snapshot_date, body from catalog_files
where snapshot_date >= (select max(snapshot_date) from catalog_files
    where snapshot_date - 1 not in (select snapshot_date from catalog_files))
"""
