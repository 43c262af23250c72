"""DuckDB statements of what the catalogue jobs return, used to test them.

Each statement runs over views named after the tables (``model_snapshots``,
``catalog_files``, ``price_lookups``) and is written independently of the
Spark plans.  The model dimension, the price changes and what is built on them
have no statement, nor have jobs whose result depends on written folders, run
times or JSON text formatting; their tests hold literal rows or check laws.
"""

from __future__ import annotations

from snapledger.plans.history import MODEL_PRICE_HISTORY_SQL
from snapledger.plans.staging import STAGE_MODELS_SQL, STAGED_WITH_RECORD_SQL
from snapledger.sources.landing import (
    CHECK_DUPLICATE_KEYS_SQL,
    CHECK_ENVELOPE_SQL,
    CHECK_MIN_VOLUME_SQL,
    CHECK_REQUIRED_FIELDS_SQL,
    LANDING_ENVELOPE_CTES,
    LANDING_SCAN_SQL,
    REQUIRED_FIELDS_BODY,
)


# Shared building blocks: staging with record text, history, daily fact and
# loaded days, as common table expressions.
_BASE = f"""
with st as ({STAGED_WITH_RECORD_SQL}),
h as ({MODEL_PRICE_HISTORY_SQL}),
newest as (select max(snapshot_date) as d from model_snapshots),
daily as (
    select model_snapshot_id, snapshot_date, model_id, provider, context_length,
        max_completion_tokens, input_price_per_1m_tokens, output_price_per_1m_tokens,
        is_variable_pricing, is_free,
        cast(round((3 * input_price_per_1m_tokens + output_price_per_1m_tokens) * 0.25, 6)
             as decimal(18, 6)) as blended_price_per_1m_tokens
    from st
),
cal as (
    select snapshot_date as d, row_number() over (order by snapshot_date) as ord,
        lag(snapshot_date) over (order by snapshot_date) as prev_d,
        lead(snapshot_date) over (order by snapshot_date) as next_d
    from (select distinct snapshot_date from model_snapshots)
),
dr as (
    select * from (select *, row_number() over (partition by model_id, snapshot_date
        order by (loaded_at is null), loaded_at desc, raw_json desc) as rn from st) where rn = 1
)
"""

_HIST_COLS = """model_id, provider, model_name, snapshot_date, context_length, max_completion_tokens,
    input_price_per_1m_tokens, output_price_per_1m_tokens, is_variable_pricing, is_free, valid_from, valid_to"""

LATEST_MODELS_SQL = _BASE + """
select model_id, provider, model_name, snapshot_date, context_length, max_completion_tokens,
    input_price_per_1m_tokens, output_price_per_1m_tokens, is_variable_pricing, is_free
from (select *, row_number() over (partition by model_id
        order by (loaded_at is null), loaded_at desc, raw_json desc) as rn
      from st where snapshot_date = (select d from newest)) where rn = 1
"""

LATEST_ROW_PER_KEY_SQL = _BASE + """
select * exclude (rn, raw_json) from (select *, row_number() over (partition by model_id
    order by snapshot_date desc, (loaded_at is null), loaded_at desc, raw_json desc) as rn from st)
where rn = 1
"""

FIRST_LAST_SEEN_SQL = """
select model_id, min(snapshot_date) as first_seen_date, max(snapshot_date) as last_seen_date,
    cast(count(distinct snapshot_date) as bigint) as days_listed
from model_snapshots group by model_id
"""

VERSION_COUNT_SQL = _BASE + """
select model_id, cast(count(*) as bigint) as price_version_count,
    cast(count(*) filter (where valid_to is null) as bigint) as open_versions,
    max(valid_from) filter (where valid_to is null) as current_valid_from
from h group by model_id
"""

DAILY_PRICE_FACT_SQL = _BASE + "select * from daily"

PROVIDER_COUNTS_SQL = _BASE + """
select snapshot_date, provider, cast(count(*) as bigint) as model_count,
    cast(count(*) filter (where is_free) as bigint) as free_model_count,
    max(context_length) as max_context_length
from daily group by snapshot_date, provider
"""

CHEAPEST_PAID_MODEL_SQL = _BASE + """
select snapshot_date, provider, model_id as cheapest_paid_model_id,
    blended_price_per_1m_tokens as cheapest_paid_blended_price
from (select *, row_number() over (partition by snapshot_date, provider
        order by blended_price_per_1m_tokens, model_id) as rn
      from daily where blended_price_per_1m_tokens > 0) where rn = 1
"""

PROVIDER_DAILY_SUMMARY_SQL = _BASE + """,
paid as (select *, row_number() over (partition by snapshot_date, provider
            order by blended_price_per_1m_tokens, model_id) as rn,
         count(*) over (partition by snapshot_date, provider) as n
         from daily where blended_price_per_1m_tokens > 0),
med as (select snapshot_date, provider, blended_price_per_1m_tokens as m from paid
        where rn = (n + 1) // 2),
cheap as (select snapshot_date, provider, model_id as cid, blended_price_per_1m_tokens as cp
          from paid where rn = 1),
cnt as (select snapshot_date, provider, cast(count(*) as bigint) as model_count,
            cast(count(*) filter (where is_free) as bigint) as free_model_count,
            max(context_length) as max_context_length
        from daily group by snapshot_date, provider)
select provider || '|' || strftime(snapshot_date, '%Y-%m-%d') as provider_day_id, snapshot_date,
    provider, model_count, free_model_count, max_context_length,
    med.m as median_paid_blended_price, cheap.cid as cheapest_paid_model_id,
    cheap.cp as cheapest_paid_blended_price
from cnt left join med using (snapshot_date, provider) left join cheap using (snapshot_date, provider)
"""


PRICE_SERIES_SQL = _BASE + """
select snapshot_date, model_id, provider, input_price_per_1m_tokens, output_price_per_1m_tokens,
    blended_price_per_1m_tokens
from daily where snapshot_date between (select d from newest) - interval 13 day and (select d from newest)
"""


PRICE_AS_OF_SQL = _BASE + """
select l.lookup_id, l.model_id, l.as_of_date, v.valid_from is not null as found,
    v.valid_from as version_valid_from, v.input_price_per_1m_tokens, v.output_price_per_1m_tokens,
    v.is_variable_pricing, v.is_free
from (select distinct lookup_id, model_id, as_of_date from price_lookups) l
left join h v on v.model_id = l.model_id and v.valid_from <= l.as_of_date
    and (v.valid_to is null or l.as_of_date < v.valid_to)
"""

CATALOG_AS_OF_DATE_SQL = _BASE + f"""
select {_HIST_COLS} from h,
    (select min(snapshot_date) + cast((max(snapshot_date) - min(snapshot_date)) // 2 as integer) as t
     from model_snapshots) p
where valid_from <= p.t and (valid_to is null or p.t < valid_to)
"""

SNAPSHOT_DAY_DIFF_SQL = _BASE + """,
two as (select max(d) filter (where ord = (select max(ord) from cal) - 1) as d1,
               max(d) filter (where ord = (select max(ord) from cal)) as d2 from cal),
o as (select * from dr where snapshot_date = (select d1 from two)),
n as (select * from dr where snapshot_date = (select d2 from two))
select coalesce(o.model_id, n.model_id) as model_id,
    case when o.model_id is null then 'added' when n.model_id is null then 'removed' else 'changed' end as diff,
    o.input_price_per_1m_tokens as old_input_price, n.input_price_per_1m_tokens as new_input_price,
    o.output_price_per_1m_tokens as old_output_price, n.output_price_per_1m_tokens as new_output_price,
    o.context_length as old_context_length, n.context_length as new_context_length
from o full outer join n on o.model_id = n.model_id
where o.model_id is null or n.model_id is null
    or o.input_price_per_1m_tokens is distinct from n.input_price_per_1m_tokens
    or o.output_price_per_1m_tokens is distinct from n.output_price_per_1m_tokens
    or o.context_length is distinct from n.context_length
    or o.max_completion_tokens is distinct from n.max_completion_tokens
    or o.is_variable_pricing is distinct from n.is_variable_pricing
"""

_LISTED = """
listed as (select m.model_id, m.snapshot_date, cal.ord
           from (select distinct model_id, snapshot_date from model_snapshots) m
           join cal on cal.d = m.snapshot_date)
"""

DELISTED_MODELS_SQL = _BASE + "," + _LISTED + """,
sp as (select model_id, min(snapshot_date) as s, max(snapshot_date) as e from
       (select *, ord - row_number() over (partition by model_id order by snapshot_date) as g from listed)
       group by model_id, g)
select sp.model_id, sp.e as last_listed_date, cal.next_d as removed_on,
    exists (select 1 from listed l where l.model_id = sp.model_id and l.snapshot_date > sp.e) as relisted
from sp join cal on cal.d = sp.e where cal.next_d is not null
"""

RELISTED_MODELS_SQL = _BASE + "," + _LISTED + """
select x.model_id, c.next_d as gap_start, x.snapshot_date as returned_on,
    cast(x.ord - x.pord - 1 as bigint) as missed_loaded_days
from (select *, lag(ord) over (partition by model_id order by snapshot_date) as pord,
        lag(snapshot_date) over (partition by model_id order by snapshot_date) as pdate from listed) x
join cal c on c.d = x.pdate
where x.pord is not null and x.ord - x.pord > 1
"""

NEW_MODEL_LAUNCHES_SQL = _BASE + """
select model_id, snapshot_date as first_seen_date, provider, model_name, input_price_per_1m_tokens,
    output_price_per_1m_tokens
from (select *, row_number() over (partition by model_id order by snapshot_date) as k from dr)
where k = 1 and snapshot_date > (select min(snapshot_date) from model_snapshots)
"""

MISSING_LOAD_DAYS_SQL = _BASE + """
select cast(g.missing_date as date) as missing_date, c.d as previous_loaded_date,
    c.next_d as next_loaded_date
from cal c, lateral (select unnest(generate_series(c.d + interval 1 day, c.next_d - interval 1 day,
    interval 1 day)) as missing_date) g
where c.next_d is not null and c.next_d - c.d > 1
"""

CATALOG_DAY_COUNTS_SQL = _BASE + """
select d.snapshot_date, d.row_count, d.model_count, d.provider_count, d.free_count, d.variable_count,
    d.paid_count, l.first_loaded_at, l.last_loaded_at
from (select snapshot_date, cast(count(*) as bigint) as row_count,
        cast(count(distinct model_id) as bigint) as model_count,
        cast(count(distinct provider) as bigint) as provider_count,
        cast(count(*) filter (where is_free) as bigint) as free_count,
        cast(count(*) filter (where is_variable_pricing) as bigint) as variable_count,
        cast(count(*) filter (where blended_price_per_1m_tokens > 0) as bigint) as paid_count
      from daily group by snapshot_date) d
join (select snapshot_date, min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at
      from model_snapshots group by snapshot_date) l using (snapshot_date)
"""

DATE_DIMENSION_SQL = """
with days as (select cast(unnest(generate_series(min(snapshot_date), max(snapshot_date), interval 1 day))
                   as date) as date_day from model_snapshots),
per as (select snapshot_date, count(distinct model_id) as n from model_snapshots group by 1)
select date_day, cast(year(date_day) as integer) as year, cast(month(date_day) as integer) as month,
    cast(isodow(date_day) as integer) as day_of_week, per.n is not null as is_loaded,
    cast(coalesce(per.n, 0) as bigint) as model_count
from days left join per on per.snapshot_date = days.date_day
"""

PROVIDER_DIMENSION_SQL = _BASE + """
select provider, min(snapshot_date) as first_seen_date, max(snapshot_date) as last_seen_date,
    cast(count(distinct model_id) as bigint) as models_ever,
    cast(count(distinct model_id) filter (where snapshot_date = (select d from newest)) as bigint)
        as active_models,
    count(distinct model_id) filter (where snapshot_date = (select d from newest)) > 0 as is_active
from st group by provider
"""


CHECK_UNIQUE_SQL = _BASE + """
select model_snapshot_id, cast(count(*) as bigint) as occurrences from st
where model_snapshot_id is not null group by 1 having count(*) > 1
"""

CHECK_NOT_NULL_SQL = _BASE + """
select column_name, severity, null_rows,
    case when null_rows = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from (
    select 'model_snapshot_id' as column_name, 'error' as severity,
        cast(count(*) filter (where model_snapshot_id is null) as bigint) as null_rows from st
    union all select 'snapshot_date', 'error', cast(count(*) filter (where snapshot_date is null) as bigint) from st
    union all select 'model_id', 'error', cast(count(*) filter (where model_id is null) as bigint) from st
    union all select 'provider', 'error', cast(count(*) filter (where provider is null) as bigint) from st
    union all select 'model_name', 'warn', cast(count(*) filter (where model_name is null) as bigint) from st
    union all select 'context_length', 'warn', cast(count(*) filter (where context_length is null) as bigint) from st
)
"""


CHECK_NON_NEGATIVE_SQL = _BASE + """
select model_snapshot_id, input_price_per_1m_tokens, output_price_per_1m_tokens from st
where input_price_per_1m_tokens < 0 or output_price_per_1m_tokens < 0
"""

CHECK_FRESHNESS_SQL = """
with m as (select max(loaded_at) as max_loaded_at,
        cast(max(snapshot_date) + interval 1 day as timestamptz) as r from model_snapshots)
select max_loaded_at, age_seconds,
    case when max_loaded_at is null or age_seconds > 345600 then 'error'
         when age_seconds > 172800 then 'warn' else 'pass' end as status
from (select max_loaded_at,
        cast(trunc((epoch_us(r) - epoch_us(max_loaded_at)) / 1000000.0) as bigint) as age_seconds from m)
"""


# Per landed day: files, bad envelopes, records, record problems and repeated ids
# (common table expressions; ``load_status`` is the verdict of loading the day).
LANDING_DAY_STATS_SQL = "with " + LANDING_ENVELOPE_CTES + """,
fstats as (select snapshot_date, cast(count(*) as bigint) as file_count,
        count(*) filter (where problem is not null) as bad_files,
        cast(coalesce(sum(case when problem is null then json_array_length(body, '$.data') end), 0) as bigint)
            as record_count,
        max(landed_at) as last_landed
    from env group by snapshot_date),
rstats as (select snapshot_date,
        cast(count(*) - count(distinct model_id) - max(case when model_id is null then 1 else 0 end) as bigint)
            as duplicate_ids
    from recs2 group by snapshot_date),
bad as (select snapshot_date, count(*) as bad_records from (""" + REQUIRED_FIELDS_BODY + """) group by 1),
stats as (select f.*, coalesce(r.duplicate_ids, 0) as duplicate_ids, coalesce(b.bad_records, 0) as bad_records
    from fstats f left join rstats r using (snapshot_date) left join bad b using (snapshot_date)),
load_status as (select snapshot_date,
        case when bad_files > 0 then 'invalid' when duplicate_ids > 0 then 'rejected' else 'loaded' end as status,
        case when bad_files = 0 and duplicate_ids = 0 then record_count else 0 end as rows_loaded,
        case when bad_files = 0 then duplicate_ids else 0 end as duplicate_ids
    from stats)
"""

LOAD_RAW_DAY_SQL = LANDING_DAY_STATS_SQL + """
select snapshot_date, status, cast(rows_loaded as bigint) as rows_loaded, cast(duplicate_ids as bigint) as duplicate_ids
from load_status where snapshot_date = (select max(snapshot_date) from catalog_files)
"""

BACKFILL_RAW_RANGE_SQL = LANDING_DAY_STATS_SQL + """,
days as (select cast(unnest(generate_series(min(snapshot_date), max(snapshot_date), interval 1 day)) as date) as d
         from catalog_files)
select days.d as snapshot_date, coalesce(l.status, 'missing') as status,
    cast(coalesce(l.rows_loaded, 0) as bigint) as rows_loaded, cast(coalesce(l.duplicate_ids, 0) as bigint) as duplicate_ids
from days left join load_status l on l.snapshot_date = days.d
"""

LAND_CATALOG_DAY_SQL = LANDING_DAY_STATS_SQL + """
select snapshot_date, file_count, record_count,
    case when bad_files > 0 or record_count < 50 or bad_records > 0 then 'rejected' else 'landed' end as status,
    case when bad_files > 0 then 'bad_envelope' when record_count < 50 then 'too_few_records'
         when bad_records > 0 then 'missing_id_or_pricing' end as reason
from stats where snapshot_date = (select max(snapshot_date) from catalog_files)
"""

# The raw table after reloading its newest day that also has landed files.
_CORRECTED_RAW = LANDING_DAY_STATS_SQL + """,
target as (select max(m.snapshot_date) as d from (select distinct snapshot_date from model_snapshots) m
           where m.snapshot_date in (select snapshot_date from catalog_files)),
run as (select max(landed_at) as r from catalog_files where snapshot_date = (select d from target)),
ok as (select snapshot_date from load_status where status = 'loaded' and snapshot_date = (select d from target)),
corrected as (
    select * from model_snapshots where snapshot_date not in (select snapshot_date from ok)
    union all
    select snapshot_date, model_id, cast(rec as varchar) as raw_json, source_file, (select r from run) as loaded_at
    from recs2 where snapshot_date in (select snapshot_date from ok)
)
"""
RELOAD_CORRECTED_DAY_SQL = (
    _CORRECTED_RAW
    + ", history_over as ("
    + MODEL_PRICE_HISTORY_SQL.replace("model_snapshots", "corrected")
    + ") select * from history_over"
)


MODEL_LIFECYCLE_SUMMARY_SQL = _BASE + "," + _LISTED + """,
sp as (select model_id, count(distinct g) as spells from
       (select model_id, ord - row_number() over (partition by model_id order by snapshot_date) as g from listed)
       group by model_id),
seen as (select model_id, min(snapshot_date) as f, max(snapshot_date) as l,
         cast(count(distinct snapshot_date) as bigint) as n from model_snapshots group by model_id),
ver as (select model_id, count(*) as v, min(input_price_per_1m_tokens) as lo, max(input_price_per_1m_tokens) as hi
        from h group by model_id)
select seen.model_id, split_part(seen.model_id, '/', 1) as provider, seen.f as first_seen_date,
    seen.l as last_seen_date, seen.n as days_listed, cast(sp.spells as bigint) as listing_spells,
    cast(coalesce(ver.v, 0) as bigint) as price_versions, ver.lo as min_input_price, ver.hi as max_input_price,
    seen.l = (select d from newest) as is_active
from seen join sp using (model_id) left join ver using (model_id)
"""

CHECK_SUDDEN_DROP_SQL = """
WITH listed AS (SELECT DISTINCT model_id, snapshot_date FROM model_snapshots),
days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM model_snapshots)
),
counted AS (
  SELECT d.snapshot_date, d.previous_date, count(*) AS previous_count,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM listed n WHERE n.model_id = p.model_id AND n.snapshot_date = d.snapshot_date)) AS missing_count
  FROM days d JOIN listed p ON p.snapshot_date = d.previous_date
  GROUP BY ALL
)
SELECT *, 100 * missing_count / previous_count AS missing_pct, 100 * missing_count / previous_count <= 5 AS passed
FROM counted
"""

ORACLE_SQL: dict[str, str] = {
    "stage_models": STAGE_MODELS_SQL,
    "model_price_history": MODEL_PRICE_HISTORY_SQL,
    "history_daily_fold": MODEL_PRICE_HISTORY_SQL,
    "apply_daily_snapshot": MODEL_PRICE_HISTORY_SQL,
    "latest_models": LATEST_MODELS_SQL,
    "latest_row_per_key": LATEST_ROW_PER_KEY_SQL,
    "first_last_seen": FIRST_LAST_SEEN_SQL,
    "version_count": VERSION_COUNT_SQL,
    "daily_price_fact": DAILY_PRICE_FACT_SQL,
    "incremental_daily_fact": DAILY_PRICE_FACT_SQL,
    "provider_counts": PROVIDER_COUNTS_SQL,
    "cheapest_paid_model": CHEAPEST_PAID_MODEL_SQL,
    "provider_daily_summary": PROVIDER_DAILY_SUMMARY_SQL,
    "price_series": PRICE_SERIES_SQL,
    "price_as_of": PRICE_AS_OF_SQL,
    "catalog_as_of_date": CATALOG_AS_OF_DATE_SQL,
    "snapshot_day_diff": SNAPSHOT_DAY_DIFF_SQL,
    "delisted_models": DELISTED_MODELS_SQL,
    "relisted_models": RELISTED_MODELS_SQL,
    "new_model_launches": NEW_MODEL_LAUNCHES_SQL,
    "missing_load_days": MISSING_LOAD_DAYS_SQL,
    "catalog_day_counts": CATALOG_DAY_COUNTS_SQL,
    "date_dimension": DATE_DIMENSION_SQL,
    "provider_dimension": PROVIDER_DIMENSION_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "check_freshness": CHECK_FRESHNESS_SQL,
    "check_sudden_drop": CHECK_SUDDEN_DROP_SQL,
    "check_envelope": CHECK_ENVELOPE_SQL,
    "check_min_volume": CHECK_MIN_VOLUME_SQL,
    "check_required_fields": CHECK_REQUIRED_FIELDS_SQL,
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "landing_scan": LANDING_SCAN_SQL,
    "load_raw_day": LOAD_RAW_DAY_SQL,
    "backfill_raw_range": BACKFILL_RAW_RANGE_SQL,
    "land_catalog_day": LAND_CATALOG_DAY_SQL,
    "reload_corrected_day": RELOAD_CORRECTED_DAY_SQL,
    "model_lifecycle_summary": MODEL_LIFECYCLE_SUMMARY_SQL,
}
