from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pandas as pd

from skyledger.plans import landing
from tests.oracle import run_duckdb


def _feed(root: str) -> pd.DataFrame:
    feed = run_duckdb("SELECT DISTINCT file_name, line_no, line, received_at FROM flight_feed", root)
    return feed


def _date(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            if fmt == "%Y-%m-%d" and not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
                continue
            if fmt == "%m/%d/%Y" and not re.fullmatch(r"\d{2}/\d{2}/\d{4}", text):
                continue
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def _time(text):
    m = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?", text or "")
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?\d+", text) else None


def brute_force_csv(root: str) -> list[tuple]:
    feed = _feed(root)
    feed = feed[feed.file_name.str.endswith(".csv")]
    out = []
    for (name, received), lines in feed.groupby(["file_name", "received_at"]):
        lines = lines.sort_values("line_no")
        header = None
        for row in lines.itertuples():
            cells = [c.strip() or None for c in next(csv.reader(io.StringIO(row.line)))]
            if row.line_no == 1:
                header = cells
                continue
            rec = dict(zip(header, cells))
            date = _date(rec.get("date"))
            if date is None or not (dt.date(2016, 1, 1) <= date <= dt.date(2019, 12, 31)):
                continue
            out.append((_int(rec.get("flight_id")), date, _time(rec.get("start_time_actual")),
                        _time(rec.get("end_time_actual")), _int(rec.get("route_id")), _int(rec.get("plane_id")),
                        name, row.line_no))
    return sorted(out, key=repr)


def test_csv_load_matches_brute_force(spark, sf001):
    got = landing.flight_csv_load(spark, sf001).toPandas()
    rows = sorted(
        [(r.flight_id if pd.notna(r.flight_id) else None, r.date, *(None if pd.isna(v) else int(v) for v in (r.start_time_actual, r.end_time_actual, r.route_id, r.plane_id)), r.file_name, r.line_no)
         for r in got.itertuples()],
        key=repr,
    )
    rows = [(int(r[0]) if r[0] is not None else None, *r[1:]) for r in rows]
    assert rows == brute_force_csv(sf001)
    assert len(rows) > 0


def brute_force_dump(root: str, with_received: bool = False) -> list[tuple]:
    feed = _feed(root)
    feed = feed[feed.file_name.str.endswith(".sql")]
    out = []
    pat = re.compile(r"INSERT \[dbo\]\.\[(\w+)\] \((.*?)\) VALUES \((.*)\)\s*$")
    for row in feed.itertuples():
        m = pat.match(row.line)
        if not m or m[1] != "flights":
            continue
        cols = [c.strip().strip("[]") for c in m[2].split(",")]
        vals = []
        for tok in re.findall(r"CAST\(N'[^']*' AS \w+\)|N'[^']*'|NULL|-?\d+", m[3]):
            vals.append(None if tok == "NULL" else (re.search(r"'([^']*)'", tok)[1] if "'" in tok else tok))
        rec = dict(zip(cols, vals))
        d = rec.get("date")
        item = (_int(rec.get("flight_id")), dt.date.fromisoformat(d) if d else None,
                _time(rec.get("start_time_actual")), _time(rec.get("end_time_actual")),
                _int(rec.get("route_id")), _int(rec.get("plane_id")), row.file_name, row.line_no)
        out.append(item + (row.received_at.to_pydatetime(),) if with_received else item)
    return sorted(out, key=repr)


def test_dump_load_matches_brute_force(spark, sf001):
    got = landing.flight_dump_load(spark, sf001).collect()
    rows = sorted([(r.flight_id, r.date, r.start_time_actual, r.end_time_actual, r.route_id, r.plane_id,
                    r.file_name, r.line_no) for r in got], key=repr)
    assert rows == brute_force_dump(sf001)
    assert len(rows) > 0


def test_upsert_takes_latest_delivery_and_is_idempotent(spark, sf001, scratch):
    from skyledger.tables import Tables

    t = Tables(spark, sf001)
    first = landing.flight_feed_upsert(t, target=f"{scratch}/v1")
    again = landing.flight_feed_upsert(t.with_tables(flights=first), target=f"{scratch}/v2")
    a = sorted(map(tuple, first.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert a == b
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))
    stored = {r.flight_id for r in t.flights.select("flight_id").collect()}
    assert stored <= set(ids)


def test_conformance_flags_bad_fields(spark, sf001):
    got = landing.feed_field_conformance(spark, sf001).collect()
    assert got, "the feed carries junk dates"
    bad_dates = {r.value for r in got if r.column_name == "date"}
    assert any("/" in v for v in bad_dates) or bad_dates & {"TBD", "0000-00-00", "2017-02-30", "n/a"}
    for r in got:
        if r.column_name == "date":
            assert _date(r.value) is None or "/" in r.value
        if r.column_name in ("route_id", "plane_id", "flight_id"):
            assert _int(r.value) is None or abs(_int(r.value)) > 2**31


def test_upsert_matches_brute_force(spark, sf001, scratch):
    csv_rows = brute_force_csv_all(sf001)
    dump_rows = brute_force_dump(sf001, with_received=True)
    records = {}
    for rec in csv_rows + dump_rows:
        fid = rec[0]
        if fid is None:
            continue
        rank = (rec[8], rec[6], rec[7])
        if fid not in records or rank > records[fid][0]:
            records[fid] = (rank, rec[:6])
    stored = run_duckdb("SELECT * FROM flights", sf001)
    want = {}
    for r in stored.itertuples():
        want[r.flight_id] = (r.flight_id, r.date, *(None if pd.isna(v) else int(v) for v in (r.start_time_actual, r.end_time_actual, r.route_id, r.plane_id)))
        want[r.flight_id] = tuple(None if (isinstance(v, float) and v != v) or v is pd.NaT else v for v in want[r.flight_id])
    for fid, (_, values) in records.items():
        want[fid] = values
    got = {r.flight_id: tuple(r) for r in landing.flight_feed_upsert(spark, sf001, target=f"{scratch}/m").collect()}
    assert set(got) == set(want)
    for fid in want:
        assert got[fid] == want[fid], fid


def brute_force_csv_all(root: str) -> list[tuple]:
    """CSV flight rows without the date filter, with the source delivery time last."""
    feed = _feed(root)
    feed = feed[feed.file_name.str.endswith(".csv")]
    out = []
    for (name, received), lines in feed.groupby(["file_name", "received_at"]):
        header = None
        for row in lines.sort_values("line_no").itertuples():
            cells = [c.strip() or None for c in next(csv.reader(io.StringIO(row.line)))]
            if row.line_no == 1:
                header = cells
                continue
            rec = dict(zip(header, cells))
            out.append((_int(rec.get("flight_id")), _date(rec.get("date")), _time(rec.get("start_time_actual")),
                        _time(rec.get("end_time_actual")), _int(rec.get("route_id")), _int(rec.get("plane_id")),
                        name, row.line_no, received.to_pydatetime()))
    return out


def test_conformance_matches_brute_force(spark, sf001):
    feed = _feed(sf001)
    feed = feed[feed.file_name.str.endswith(".csv")]
    want = set()
    int_ok = lambda t, bits: bool(re.fullmatch(r"[+-]?\d+", t)) and -(2 ** (bits - 1)) <= int(t) < 2 ** (bits - 1)
    for (name, _), lines in feed.groupby(["file_name", "received_at"]):
        header = None
        for row in lines.sort_values("line_no").itertuples():
            cells = [c.strip() or None for c in next(csv.reader(io.StringIO(row.line)))]
            if row.line_no == 1:
                header = cells
                continue
            for col, text in zip(header, cells):
                if text is None or col == "remarks":
                    continue
                if col == "flight_id":
                    ok = int_ok(text, 64)
                elif col in ("route_id", "plane_id"):
                    ok = int_ok(text, 32)
                elif col == "date":
                    try:
                        ok = bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", text)) and dt.date.fromisoformat(text) is not None
                    except ValueError:
                        ok = False
                else:
                    m = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})", text)
                    ok = bool(m) and int(m[1]) <= 23 and int(m[2]) <= 59 and int(m[3]) <= 59
                if not ok:
                    want.add((name, row.line_no, col, text))
    got = {tuple(r) for r in landing.feed_field_conformance(spark, sf001).collect()}
    assert got == want
