import os

import duckdb
import pyarrow.parquet as pq

from rollbook import jobs
from rollbook.sources import csv_drop, json_drop
from tests import brute


def rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_ingest_json_drop(spark, table_dir):
    want = brute.json_listings(rows(table_dir, "record_json"))
    got = jobs.ingest_json_drop(spark, table_dir)
    assert got.columns == list(jobs.JSON_LISTING_COLUMNS)
    assert sorted(map(key, got.collect())) == sorted(map(key, want))


def test_json_parse_errors(spark, table_dir):
    want = brute.json_errors(rows(table_dir, "record_json"))
    got = jobs.json_parse_errors(spark, table_dir)
    assert got.columns == ["snapshot_id", "line_no", "body"]
    assert sorted(tuple(r) for r in got.collect()) == want


def duck(table_dir, sql):
    con = duckdb.connect()
    con.register("record_json", pq.read_table(os.path.join(table_dir, "record_json.parquet")))
    return con.execute(sql).fetchall()


def test_json_drop_matches_duckdb(spark, table_dir):
    got = jobs.ingest_json_drop(spark, table_dir).collect()
    assert sorted(map(key, got)) == sorted(map(key, duck(table_dir, json_drop.JSON_LISTINGS_SQL)))
    errors = jobs.json_parse_errors(spark, table_dir).collect()
    assert sorted(tuple(r) for r in errors) == sorted(duck(table_dir, json_drop.JSON_ERRORS_SQL))


def test_ingest_csv_drop(spark, table_dir):
    lines = [(r["snapshot_id"], r["line_no"], r["line"]) for r in rows(table_dir, "csv_lines")]
    good, _ = brute.csv_records(lines)
    got = jobs.ingest_csv_drop(spark, table_dir)
    assert got.columns == list(jobs.CSV_LISTING_COLUMNS)
    assert sorted(map(key, got.collect())) == sorted(map(key, good))


def test_csv_line_errors(spark, table_dir):
    lines = [(r["snapshot_id"], r["line_no"], r["line"]) for r in rows(table_dir, "csv_lines")]
    _, bad = brute.csv_records(lines)
    got = jobs.csv_line_errors(spark, table_dir)
    assert got.columns == ["snapshot_id", "line_no", "line", "reason"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(bad)


# Made-up drop lines for the test, one per edge case.
JSON_LINES = [
    '{"name": "A", "jobTitle": "T", "telephone": 2025550101}',
    '[{"name": "B"}, 7, {"name": "C", "worksFor": {"name": "O"}}]',
    '{"name": "D"',
    "",
    "  \t ",
    "null",
    "{}",
    '"text"',
    '{"name": "E", "JobTitle": "wrong case"}',
    '{"name": "F\\u00e9"} trailing',
    '[]',
    '[{"name": "G"}, {"name": "H"}',
]


def test_odd_json_lines(spark):
    data = [dict(snapshot_id=5, line_no=i + 1, body=b) for i, b in enumerate(JSON_LINES)]
    df = spark.createDataFrame([(d["snapshot_id"], d["line_no"], d["body"]) for d in data],
                               "snapshot_id bigint, line_no bigint, body string")
    got = sorted(map(key, json_drop.ingest_json_lines(df).collect()))
    assert got == sorted(map(key, brute.json_listings(data)))
    assert ("5", "7", "0", "", "", "", "", "") in got
    errors = sorted(tuple(r) for r in json_drop.json_parse_errors(df).collect())
    assert errors == brute.json_errors(data)
    assert [e[1] for e in errors] == [3, 6, 8, 10, 12]


# Made-up CSV files for the test: quoted commas and line breaks, a lost quote,
# wrong field counts, blank lines, a repeated header and CR endings.
CSV_FILES = {
    1: ["﻿name,title,office,address,phone",
        'Ann,Clerk,"Office, North","1 Main St",(202) 555-0101\r',
        '"Bob ""B""",Aide,East,"2 Line',
        'Two",555',
        "",
        "name,title,office,address,phone",
        "Cy,Aide,East,,",
        "Di,Aide,East",
        'Ed,Ai"de,East,x,1',
        '"Fay"x,Aide,East,x,1',
        "Gus,Aide,East,x,1,extra"],
    2: ["name,title,office,address,phone",
        "Hal,Aide,West,x,1",
        '"Ivy,Aide,West,x,1',
        "Jo,Aide,West,x,1"],
    3: ["name,title,office,address,phone",
        ' Kim ,"",West,"a\\b",\\1'],
}


def test_odd_csv_files(spark):
    lines = [(s, i + 1, line) for s, ls in CSV_FILES.items() for i, line in enumerate(ls)]
    df = spark.createDataFrame(lines, "snapshot_id bigint, line_no bigint, line string")
    good, bad = brute.csv_records(lines)
    for block in (2, 3, 1 << 18):
        parsed = csv_drop.parse_csv_lines(df, block_size=block)
        assert sorted(map(key, csv_drop.csv_listings(parsed).collect())) == sorted(map(key, good))
        assert sorted(tuple(r) for r in csv_drop.csv_errors(parsed).collect()) == sorted(bad)
    reasons = {(s, n): r for s, n, _, r in bad}
    assert reasons == {(1, 8): "field_count", (1, 9): "bad_quote", (1, 10): "bad_quote",
                       (1, 11): "field_count", (2, 3): "unclosed_quote"}
    assert (1, 3, 'Bob "B"', "Aide", "East", "2 Line\nTwo", "555") in good
    assert (1, 7, "Cy", "Aide", "East", None, None) in good
    assert (3, 2, " Kim ", None, "West", "a\\b", "\\1") in good


def test_a_lost_quote_is_judged_without_joining_its_lines(spark):
    # Made-up file for the test: a quote left open over many lines that then
    # closes in the wrong place, and a good record with many quoted lines.
    lines = ["name,title,office,address,phone", '"Ann,Aide,West,x,1', *["Bo,Aide,West,x,1"] * 500,
             'Cy"x,Aide,West,x,1', 'Di,Aide,West,"1 Main', *["", 'say ""hi"", all'] * 3, '",5', "Ed,Aide,West,x,1"]
    data = [(9, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(data, "snapshot_id bigint, line_no bigint, line string")
    good, bad = brute.csv_records(data)
    parsed = csv_drop.parse_csv_lines(df, block_size=64)
    assert [r["reason"] for r in csv_drop.csv_errors(parsed).collect()] == ["bad_quote"] == [b[3] for b in bad]
    assert sorted(map(key, csv_drop.csv_listings(parsed).collect())) == sorted(map(key, good))
    assert len(good) == 2


def test_json_schema_inference(spark, table_dir):
    want = brute.schema_paths(rows(table_dir, "record_json"))
    got = jobs.json_schema_inference(spark, table_dir)
    assert got.columns == ["path", "json_type", "records", "null_values"]
    found = {r["path"]: r for r in got.collect()}
    assert {p: [r["records"], r["null_values"]] for p, r in found.items()} == want
    assert "STRING" in found["name"]["json_type"]
    assert found["worksFor"]["json_type"].startswith("OBJECT")
