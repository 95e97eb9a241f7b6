"""Uploaded CSV text against a plain line-by-line parser written from the same rules."""

import os
import re

import duckdb
import pyarrow.parquet as pq

from strata.plans import uploads
from strata.plans.screening import clean_sql
from strata.sources.csv import read_csv
from strata.sources.storage import Workspace
from strata.sources.tables import ITEM_COLUMNS, SCREENING_ANSWER_COLUMNS
from strata.sources.upload_text import parse_lines, parsed_rows, rejected_lines
from tests.helpers import data_dir, normalized

_INT = re.compile(r"[+-]?[0-9]+")


def split_fields(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    break
                j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append(line[i + 1:j].replace('""', '"'))
                i = j + 1
                if i == n:
                    return fields
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def brute_force(rows):
    files = {}
    for source_file, line_no, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        files.setdefault(source_file, {})[line_no] = text
    out = []
    for f, lines in files.items():
        if 1 not in lines:
            continue
        names = [h.lower().replace("/", "_") for h in split_fields(lines[1])]
        for no, text in lines.items():
            if no == 1 or text == "" or text.startswith("#"):
                continue
            fields = split_fields(text)
            if len(fields) != len(names):
                continue
            rec = {}
            for name, value in zip(names, fields):
                rec[name] = None if value == "" else value
            if any(rec.get(c) is not None and not _INT.fullmatch(rec[c]) for c in ITEM_COLUMNS + ["result"]):
                continue
            row = [f, no]
            for c in SCREENING_ANSWER_COLUMNS:
                v = rec.get(c)
                row.append(int(v) if v is not None and c in ITEM_COLUMNS + ["result"] else v)
            out.append(tuple(row))
    return out


def test_field_splitting(spark):
    # Made-up lines covering the quoting rules.
    lines = ['a,"b,c",d', '"x""y",z', "'Korea, South',1", '"open,2', 'a,,', '"q"x,1', '""']
    df = spark.createDataFrame([("t.csv", i + 2, line) for i, line in enumerate(lines)] +
                               [("t.csv", 1, "h1,h2,h3")], "source_file string, line_no int, line string")
    from strata.sources.upload_text import split_fields as spark_split
    got = {r.line_no: list(r.f) for r in df.select("line_no", spark_split(df.line).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i + 2] == split_fields(line), line


def test_upload_rows_match_plain_parser(spark):
    base = data_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "upload_lines.parquet")).to_pylist()
    expected = brute_force([(r["source_file"], r["line_no"], r["line"]) for r in table])
    got = uploads.upload_text_ingest(spark, base)
    assert normalized(tuple(r) for r in got.collect()) == normalized(expected)


def test_every_rejected_line_is_quarantined(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(base, "upload_lines.parquet"))
    rows, rejects = uploads.parse_uploads(lines)
    data_lines = lines.where("line_no > 1").count()
    assert rows.count() + rejects.count() == data_lines
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "empty_line", "comment", "no_header", "field_count", "bad_integer"}


def test_all_channels_clean_matches_sql_over_both_channels(spark):
    base = data_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "upload_lines.parquet")).to_pylist()
    parsed = brute_force([(r["source_file"], r["line_no"], r["line"]) for r in table])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW screenings AS SELECT * FROM read_parquet('{base}/screenings.parquet')")
    cols = ", ".join(["source_file VARCHAR", "line_no INTEGER"] +
                     [f"{c} {'INTEGER' if c in ITEM_COLUMNS + ['result'] else 'VARCHAR'}"
                      for c in SCREENING_ANSWER_COLUMNS])
    con.execute(f"CREATE TABLE parsed ({cols})")
    con.executemany(f"INSERT INTO parsed VALUES ({', '.join(['?'] * (2 + len(SCREENING_ANSWER_COLUMNS)))})", parsed)
    answers = ", ".join(SCREENING_ANSWER_COLUMNS)
    source = (f"(SELECT taken_at, {answers} FROM screenings UNION ALL "
              f"SELECT CAST(NULL AS TIMESTAMPTZ) AS taken_at, {answers} FROM parsed)")
    expected = con.execute(clean_sql(source)).fetchall()
    got = uploads.all_channels_clean(spark, base)
    assert normalized(tuple(r) for r in got.collect()) == normalized(expected)


def test_parse_lines_reads_columns_by_header_order(spark):
    # Made-up upload with swapped columns, a byte-order mark and CRLF endings.
    lines = [("u.csv", 1, "﻿b,a\r"), ("u.csv", 2, "x,1\r"), ("u.csv", 3, "y\r"), ("u.csv", 4, "#note")]
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    parsed = parse_lines(df, ["a", "b"], ["a"])
    rows, rejects = parsed_rows(parsed, ["a", "b"]), rejected_lines(parsed)
    assert [tuple(r) for r in rows.collect()] == [("u.csv", 2, 1, "x")]
    assert sorted(tuple(r) for r in rejects.collect()) == [("u.csv", 3, "field_count"), ("u.csv", 4, "comment")]


def test_empty_first_field_and_long_quoted_fields(spark):
    long_text = 'a,""b"" ' * 25_000
    lines = [("u.csv", 1, "a,b"), ("u.csv", 2, ",1"), ("u.csv", 3, f'"{long_text}",2'), ("u.csv", 4, ","),
             ("u.csv", 5, '"' + '""' * 5_000 + '",3')]
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    parsed = parse_lines(df, ["a", "b"], ["b"])
    assert rejected_lines(parsed).count() == 0
    assert sorted(tuple(r) for r in parsed_rows(parsed, ["a", "b"]).select("line_no", "a", "b").collect()) == [
        (2, None, 1), (3, long_text.replace('""', '"'), 2), (4, None, None), (5, '"' * 5_000, 3)]


def test_a_repeated_run_loads_no_file_twice(spark):
    base, ws = data_dir("sf0.001"), Workspace.fresh(spark, "test-uploads")
    first = uploads.upload_text_ingest(spark, base, ws).count()
    again = uploads.upload_text_ingest(spark, base, ws)
    assert first > 0 and again.count() == first == again.distinct().count()


def test_csv_exports_double_their_quotes(spark, tmp_path):
    (tmp_path / "export.csv").write_text('country,age\n"Korea, ""South""",31\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "export.csv")).collect()] == [('Korea, "South"', 31)]
