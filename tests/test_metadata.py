"""Metadata parsing against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from pyspark.sql import functions as F

from cubestar.plans import dimensions as dims
from cubestar.sources import metadata as meta
from cubestar.spec import SECTIONS

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0          " \
     "      　"


def records(text):
    text = text[1:] if text.startswith("﻿") else text
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [r[:-1] if r.endswith("\r") else r for r in out]


def fields(record):
    out, cur, quoted, i = [], [], False, 0
    while i < len(record):
        ch = record[i]
        if ch == '"':
            if quoted and i + 1 < len(record) and record[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == ";" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return [v if v != "" else None for v in out]


def parse(file_id, text):
    """(record_no, section, is_header, record, is_marker) per non-empty record."""
    rows, section, prev_marker = [], None, False
    for n, rec in enumerate(records(text), start=1):
        if rec == "":
            continue
        m = re.fullmatch(r'"([^"]+)"', rec.strip(WS))
        if m:
            section, prev_marker = m.group(1), True
            rows.append((n, section, False, rec, True))
            continue
        if section is not None:
            rows.append((n, section, prev_marker, rec, False))
        prev_marker = False
    return rows


def build_files(spark, texts):
    t0 = dt.datetime(2024, 1, 1)
    data = [(i, f"meta_{i}.csv", t0 + dt.timedelta(days=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "file_id long, file_name string, received_at timestamp, content string")


# Metadata files made up for the test: BOM, CRLF records with LF inside quotes,
# doubled quotes, separators and blank lines inside a field, a record ending in
# a section name, padded keys, a repeated section, surplus fields, a section
# without header and missing sections.
ODD_A = ("﻿\"TableInfos\"\r\nTableCode;Title;Description;Status;Version;Modified\r\n"
         "\"T1\";\" Travel \";\"line one\n\nline \"\"two\"\"; more\";\"ok\";\"1\";\"2024\"\r\n"
         "\"TravelModes\"\r\nKey;Title;Description\r\n"
         "\"M1  \";\"Bike\";\"Periods\"\r\n\"\tM2\";\" Cargo bicycle \";\"\"\r\n"
         "\"M3\";\"Train\";\"x\";\"surplus\"\r\n"
         "\"Periods\"\r\nKey;Title;Description\r\n\"2022JJ00\";\"2022*\";\r\n\"2021JJ00\";\"2021\"\r\n"
         "\"TravelModes\"\r\nKey;Title;Description\r\n\"M1\";\"Bike (new)\";\"d\"\r\n\"M1\";\"Bike\";\"d\"\r\n"
         "\"Margins\"\r\n")
ODD_B = ("\"TravelMotives\"\r\nKey;Title;Description\r\n\"007\";\"Shopping\";\"nan\"\r\n"
         "\"X1\";\"Other\";\"Periods\"\r\n")


@pytest.fixture(scope="module")
def odd_files(spark):
    return build_files(spark, [ODD_A, ODD_B])


@pytest.fixture(scope="module")
def given_files(spark, base_dir):
    return spark.read.parquet(f"{base_dir}/meta_files.parquet")


def expected_index(files_df):
    rows = []
    for fid, text in files_df.select("file_id", "content").collect():
        for n, sec, hdr, rec, is_marker in parse(fid, text):
            if not is_marker:
                rows.append((fid, n, sec, hdr, rec))
    return sorted(rows)


@pytest.mark.parametrize("which", ["odd", "given"])
def test_section_index(spark, which, odd_files, given_files):
    files = odd_files if which == "odd" else given_files
    from cubestar.sources.metadata import section_index
    got = sorted(tuple(r) for r in section_index(files).collect())
    assert got == expected_index(files)


@pytest.mark.parametrize("which", ["odd", "given"])
def test_dimension_members(spark, which, odd_files, given_files):
    files = odd_files if which == "odd" else given_files
    from cubestar.sources.metadata import dimension_members
    got = sorted((r.file_id, r.record_no, r.section, r.key, r.title, r.description)
                 for r in dimension_members(files).collect())
    want = []
    for fid, text in files.select("file_id", "content").collect():
        parsed = parse(fid, text)
        header = {}
        for n, sec, hdr, rec, is_marker in parsed:
            if is_marker or sec not in SECTIONS:
                continue
            if hdr:
                header[sec] = [h.strip() for h in rec.split(";")]
                continue
            f = fields(rec)
            by = dict(zip(header[sec], f))
            want.append((fid, n, sec, by.get("Key"), by.get("Title"), by.get("Description")))
    assert got == sorted(want)


def test_odd_values(spark, odd_files):
    from cubestar.sources.metadata import dimension_members
    rows = {(r.file_id, r.record_no): r for r in dimension_members(odd_files).collect()}
    assert rows[(0, 6)].key == "M1  " and rows[(0, 6)].description == "Periods"
    assert rows[(0, 7)].key == "\tM2" and rows[(0, 7)].description is None
    assert rows[(0, 11)].description is None and rows[(0, 12)].description is None
    infos = dims.table_infos(odd_files).collect()
    assert len(infos) == 1
    assert infos[0].description == 'line one\n\nline "two"; more'
    assert infos[0].title == "Travel" and infos[0].description_chars == len('line one\n\nline "two"; more')


def test_section_problems(spark, odd_files):
    got = sorted((r.file_id, r.section, r.problem, r.record_no)
                 for r in dims.section_problems(odd_files).collect())
    want = sorted([
        (0, "TravelMotives", "missing_section", None), (0, "Population", "missing_section", None),
        (0, "RegionCharacteristics", "missing_section", None),
        (0, "TravelModes", "field_count", 8),
        (0, "TravelModes", "repeated_section", 13),
        (0, "Margins", "no_header", None),
        (1, "Population", "missing_section", None), (1, "TravelModes", "missing_section", None),
        (1, "Margins", "missing_section", None), (1, "RegionCharacteristics", "missing_section", None),
        (1, "Periods", "missing_section", None),
    ])
    assert got == want


def test_given_files_have_no_problems(spark, given_files):
    assert dims.section_problems(given_files).count() == 0


def test_members_clean_and_uniqueness(spark, odd_files):
    cur = {(r.dimension, r.key): r for r in dims.current_members(odd_files).collect()}
    # Trimmed keys; the later record of the same file wins; '007' stays text; 'nan' is null.
    assert cur[("dim_travel_modes", "M1")].title == "Bike"
    assert cur[("dim_travel_modes", "M2")].title == "Cargo bicycle"
    assert cur[("dim_travel_motives", "007")].description is None
    rep = {(r.file_id, r.section, r.key): r.occurrences for r in dims.repeated_keys(odd_files).collect()}
    assert rep == {(0, "TravelModes", "M1"): 3}


def test_history_starts_only_on_change(spark):
    a = '"Periods"\r\nKey;Title;Description\r\n"2022JJ00";"2022*";\r\n'
    b = '"Periods"\r\nKey;Title;Description\r\n"2022JJ00";"2022";\r\n'
    files = build_files(spark, [a, a, b, b])
    h = sorted((r.valid_from, r.valid_to, r.title, r.is_current)
               for r in dims.member_history(files).collect())
    t0 = dt.datetime(2024, 1, 1)
    assert h == [(t0, t0 + dt.timedelta(days=2), "2022*", False), (t0 + dt.timedelta(days=2), None, "2022", True)]


def test_topic_paths(spark):
    props = spark.createDataFrame(
        [(1, 0, None, "Root"), (1, 1, 0, "Group"), (1, 2, 1, "Topic"), (1, 3, 9, "Orphan"),
         (1, 4, 5, "A"), (1, 5, 4, "B"), (1, 6, None, None), (1, 7, 6, "Under blank")],
        "file_id long, id int, parent_id int, title string")
    got = {r.id: (r.depth, r.root_id, r.path) for r in dims.topic_paths(props).collect()}
    assert got[0] == (0, 0, "Root")
    assert got[2] == (2, 0, "Root / Group / Topic")
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None) and got[5] == (None, None, None)
    assert got[7] == (1, 6, " / Under blank")


def test_a_long_cycle_and_a_long_chain_take_few_rounds(spark):
    chain = [(1, i, i - 1 if i else None, "t") for i in range(300)]
    cycle = [(2, i, (i + 1) % 300, "t") for i in range(300)] + [(2, 300, 0, "under the cycle"), (2, 301, None, "root")]
    props = spark.createDataFrame(chain + cycle, "file_id long, id int, parent_id int, title string")
    got = {(r.file_id, r.id): (r.depth, r.root_id, r.path) for r in dims.topic_paths(props).collect()}
    assert all(got[1, i] == (i, 0, " / ".join(["t"] * (i + 1))) for i in range(300))
    assert all(got[2, i] == (None, None, None) for i in range(301))
    assert got[2, 301] == (0, 301, "root")


def test_fields_may_have_another_separator(spark):
    text = '"TravelModes"\r\nKey,Title,Description\r\n"A","one; or, two",""\r\nB,plain,\r\n'
    got = meta.dimension_members(build_files(spark, [text]), separator=",").orderBy("record_no").collect()
    assert [(r["key"], r["title"], r["description"]) for r in got] == [("A", "one; or, two", None), ("B", "plain", None)]


def test_text_after_an_unclosed_quote_is_kept(spark):
    text = '"TravelModes"\r\n"Key";"Title";"Description"\r\n"A";"one";""\r\n"B";"tw o'  # made up: cut off in transfer
    files = spark.createDataFrame([(1, "m.csv", text)], "file_id long, file_name string, content string").withColumn(
        "received_at", F.current_timestamp())
    records = [r["record"] for r in meta.metadata_records(files).orderBy("record_no").collect()]
    assert records[-1] == '"B";"tw o'
