"""Small made-up catalogue inputs for law tests (invented models and prices)."""

import datetime as dt
import json

RAW = "snapshot_date date, model_id string, raw_json string, source_file string, loaded_at timestamp"
FILES = "file_path string, snapshot_date date, landed_at timestamp, body string"

D = [dt.date(2026, 9, 1) + dt.timedelta(days=i) for i in range(10)]


def record(mid, prompt="0.000001", completion="0.000002", ctx=8192, name=None, **extra):
    r = {"id": mid, "name": name or mid.upper(), "context_length": ctx,
         "pricing": None if prompt is None else {"prompt": prompt, "completion": completion}}
    r.update(extra)
    return r


def raw_rows(spark, days):
    """``days`` maps a date to a list of records (or (record, loaded_at) pairs)."""
    rows = []
    for day, recs in days.items():
        for rec in recs:
            loaded = dt.datetime(day.year, day.month, day.day, 13)
            if isinstance(rec, tuple):
                rec, loaded = rec[0], rec[1]
            rows.append((day, rec["id"], json.dumps(rec), f"landing/{day}/models.json", loaded))
    return spark.createDataFrame(rows, RAW)


def catalogue_days(spark):
    """Ten loaded days (one of them skipped) with launches, changes, a delisting and a relisting.

    Day index 4 is never loaded.  Model a/m changes price on day 2 and
    context on day 6; b/m is delisted after day 3 and relisted on day 7;
    c/m launches on day 5; d/m's price is NULL throughout; e/m is renamed on
    day 2 (no new version); day 8 repeats a/m with a later load time.
    """
    days = {}
    for i, day in enumerate(D):
        if i == 4:
            continue
        recs = [record("a/m", prompt="0.000001" if i < 2 else "0.0000008", ctx=8192 if i < 6 else 32000)]
        if i <= 3 or i >= 7:
            recs.append(record("b/m"))
        if i >= 5:
            recs.append(record("c/m", prompt="0", completion="0"))
        recs.append(record("d/m", prompt=None))
        recs.append(record("e/m", name="old" if i < 2 else "new"))
        if i == 8:
            late = dt.datetime(day.year, day.month, day.day, 18)
            recs.append((record("a/m", prompt="0.0000009", ctx=32000), late))
        days[day] = recs
    return raw_rows(spark, days)


def envelope(records, extra=None):
    doc = {"data": records}
    if extra:
        doc.update(extra)
    return json.dumps(doc)


def files_rows(spark, files):
    """``files`` is a list of (path, day, body)."""
    rows = [(p, d, dt.datetime(d.year, d.month, d.day, 9), b) for p, d, b in files]
    return spark.createDataFrame(rows, FILES)
