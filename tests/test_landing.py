"""Landed-file ingest against a brute-force reading with Python's csv and zipfile
modules, over the given files and over made-up odd files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

import pandas as pd
import pytest
from wxforge import config
from wxforge.plans import landing

TOKENS = set(config.MISSING_TOKENS) | {""}
SHAPE = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?: ([+-])(\d{2}):?(\d{2}))?$")


def _instant(text):
    m = SHAPE.match(text.strip())
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = int((m.group(2) or "").ljust(6, "0"))
    off = 0 if not m.group(3) else (int(m.group(4)) * 60 + int(m.group(5))) * (-1 if m.group(3) == "-" else 1)
    t = base + dt.timedelta(microseconds=frac) - dt.timedelta(minutes=off)
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _number(text):
    try:
        return float(text)
    except ValueError:
        return "bad"


def brute_force(files):
    """files: list of (path, bytes). Returns (readings, quarantine) as lists of tuples."""
    texts = {}
    for path, content in files:
        if path.endswith(".zip"):
            buf = io.BytesIO(content)
            if zipfile.is_zipfile(buf):
                with zipfile.ZipFile(buf) as z:
                    texts[path] = z.read(z.namelist()[0])
        else:
            texts[path] = content
    chosen = {}
    for path, _ in files:
        folder = path[:-4] if path.endswith(".zip") else path
        if path.endswith(".zip") and path in texts:
            chosen[folder] = path
        elif not path.endswith(".zip") and folder not in chosen:
            chosen[folder] = path
    for path, _ in files:
        folder = path[:-4] if path.endswith(".zip") else path
        if path.endswith(".zip") and path in texts:
            chosen[folder] = path
    readings, bad = [], []
    for path in chosen.values():
        raw = texts[path].split(b"\n")
        if raw and raw[-1] == b"":
            raw = raw[:-1]
        lines = [x.decode("utf-8", "replace") for x in raw]
        lines = [x[:-1] if x.endswith("\r") else x for x in lines]
        if lines and lines[0].startswith("﻿"):
            lines[0] = lines[0][1:]
        header = next(csv.reader([lines[0]])) if lines else []
        if any(h not in header for h in config.REQUIRED_CSV_HEADERS):
            bad.append((path, 1, "missing_column", lines[0] if lines else None))
            continue
        code = path.split("/")[1]
        for n, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader([line])) if line else [""]
            if len(fields) != len(header):
                bad.append((path, n, "field_count", line))
                continue
            row = {config.CSV_HEADERS[h]: (None if v in TOKENS else v) for h, v in zip(header, fields) if h in config.CSV_HEADERS}
            t = row.get("formatted_date")
            ts = _instant(t) if t is not None else None
            if t is not None and ts is None:
                bad.append((path, n, "bad_time", line))
                continue
            nums = {c: _number(row[c]) if row.get(c) is not None else None for c in config.MEASURE_COLUMNS}
            if any(v == "bad" for v in nums.values()):
                bad.append((path, n, "bad_number", line))
                continue
            readings.append((path, n, code, t, ts, row.get("summary"), row.get("precip_type"),
                             *[nums[c] for c in config.MEASURE_COLUMNS], row.get("daily_summary")))
    return readings, bad


def _frames(spark, files, tmp_path):
    pdf = pd.DataFrame({"path": [p for p, _ in files], "content": [c for _, c in files]})
    pdf["modified_at"] = pd.Timestamp("2017-01-02")
    pdf["length"] = [len(c) for _, c in files]
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(pdf, "path string, content binary, modified_at timestamp, length long") \
        .write.parquet(str(folder / "landed_files.parquet"))
    return str(folder)


HEADER = ",".join(config.CSV_HEADERS)


def _zip(text: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("observations.csv", text)
    return buf.getvalue()


def test_damaged_archives_and_odd_lines(spark, tmp_path):
    # Made-up files: an archive damaged inside, many quotes, Java's number suffix, a blank
    # last line ending in CRLF, and an empty file.
    row = "2006-04-01 00:00:00.000 +0000,Clear,rain,{},0.5,0.5,10,180,10,0,1010,{}"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("observations.csv", (HEADER + "\n") * 200)
    damaged = bytearray(buf.getvalue())
    damaged[50:60] = b"\xff" * 10
    plain = "\r\n".join([HEADER, row.format("1", "x"), row.format("1d", "x"), row.format("1", '"' + '""' * 5000 + '"'), "", ""])
    files = [
        ("landing/A/observations.csv", plain.encode()),
        ("landing/A/observations.csv.zip", bytes(damaged)),
        ("landing/B/observations.csv", b""),
    ]
    readings, quarantine = landing.ingest(spark, _frames(spark, files, tmp_path))
    assert sorted((r.source_path, r.line_number, len(r.daily_summary)) for r in readings.collect()) == [
        ("landing/A/observations.csv", 2, 1), ("landing/A/observations.csv", 4, 5000),
    ]
    assert sorted((r.source_path, r.line_number, r.reason) for r in quarantine.collect()) == [
        ("landing/A/observations.csv", 3, "bad_number"), ("landing/B/observations.csv", 1, "missing_column"),
    ]
