"""Strict CSV line parsing against an independent character-by-character parser, and file round trips."""

from __future__ import annotations

import pandas as pd

from marketlens.schema import CSV_HEADER, RAW_COLUMNS
from marketlens.sources.csv_lines import classify_lines, csv_file_validation, read_listing_csv
from marketlens.sources.tables import read_listings, write_listings_csv
from tests.fixtures import HAND_ROWS, raw_frame


def split_line(line: str):
    """Fields of one CSV line, or None when it is not well formed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(None if j == i else line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def expected_rows(lines: pd.DataFrame):
    out = []
    for path, group in lines.groupby("path"):
        group = group.sort_values("line_no")
        first = group[group.line_no == 1]
        valid = len(first) == 1 and first.line.iloc[0].removeprefix("﻿") == CSV_HEADER
        if not valid:
            continue
        for line_no, line in zip(group.line_no, group.line):
            if line_no == 1:
                continue
            body = line[:-1] if line.endswith("\r") else line
            if body == "" or body == CSV_HEADER:
                continue
            fields = split_line(body)
            if fields is not None and len(fields) == len(RAW_COLUMNS):
                out.append((path, int(line_no), *fields))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_accepted_rows_match_independent_parser(spark, data_root):
    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(f"{data_root}/{folder}/listing_lines.parquet")
        expected = expected_rows(lines.toPandas())
        actual = sorted((tuple(r) for r in read_listing_csv(lines).collect()), key=lambda r: (r[0], r[1]))
        assert actual == expected


def test_made_up_lines(spark):
    header = CSV_HEADER
    good = 'X,TOOLS,4.1,10,1M,"1,000+",Free,0,Teen,Tools,"May 1, 2018",1.0,4.1 and up'
    rows = [
        ("a.csv", 1, "﻿" + header),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, header),
        ("a.csv", 5, '"Map ""Lite"", offline",TRAVEL,4.2,1,1M,1+,Free,0,Teen,Travel,"May 1, 2018",,""'),
        ("a.csv", 6, '"Bad \\"Quote\\"",TOOLS,4.1,10,1M,1+,Free,0,Teen,Tools,"May 1, 2018",1.0,4.1'),
        ("a.csv", 7, "a,b,c"),
        ("a.csv", 8, good + ",extra"),
        ("b.csv", 1, header.rsplit(",", 1)[0]),
        ("b.csv", 2, good),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    parsed = {r.line_no: r for r in read_listing_csv(lines).collect()}
    assert sorted(parsed) == [2, 5]
    assert parsed[2].android_ver == "4.1 and up"
    assert parsed[5].app == 'Map "Lite", offline'
    assert parsed[5].current_ver is None and parsed[5].android_ver == ""
    stats = {r.path: tuple(r)[1:] for r in csv_file_validation(lines).collect()}
    assert stats == {"a.csv": (True, 7, 2, 2, 3), "b.csv": (False, 1, 0, 0, 1)}
    reasons = {r.line_no: r.reason for r in classify_lines(lines).collect()}
    assert reasons[6] == "malformed_quotes" and reasons[7] == "field_count:3" and reasons[8] == "field_count:14"


def test_csv_round_trip_keeps_quotes_padding_and_nulls(spark, scratch_dir):
    raw = raw_frame(spark, HAND_ROWS)
    write_listings_csv(raw, f"{scratch_dir}/export")
    back = read_listings(spark, f"{scratch_dir}/export")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_read_listings_quote_escape(spark, scratch_dir):
    # A made-up export file whose app name holds doubled quotes and a comma.
    path = f"{scratch_dir}/export.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(CSV_HEADER + "\n")
        handle.write('"Map ""Lite"", offline",TRAVEL,4.2,10,1M,1+,Free,0,Teen,Travel,"May 1, 2018",1.0,4.1\n')
    row = read_listings(spark, path).first()
    assert row.app == 'Map "Lite", offline' and row.rating == "4.2" and row.android_ver == "4.1"
    shifted = read_listings(spark, path, escape="\\").first()
    assert shifted.app != 'Map "Lite", offline'
