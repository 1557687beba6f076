"""JSON input that a lenient or limited reader would lose, invent or change.
All records and pages here are made up for the tests."""

import json

import pytest

from rollbook.plans.load import SnapshotRefused, refresh
from rollbook.sources import json_drop, pages
from rollbook.sources.files import read_json_records

PAGE = '<script>m.value("employees", {});</script>'


def _pages(spark, *arrays):
    return spark.createDataFrame([(i, 1, 200, PAGE.format(a)) for i, a in enumerate(arrays)],
                                 "page_id long, snapshot_id long, status_code int, html string")


def _lines(spark, *bodies):
    return spark.createDataFrame([(1, i, b) for i, b in enumerate(bodies)],
                                 "snapshot_id long, line_no long, body string")


def test_page_status_follows_the_json_standard(spark):
    deep = "[" * 1100 + "]" * 1100
    found = pages.extraction_status(_pages(spark, '[{"name": NaN}]', "[Infinity]", f'[{{"x": {deep}}}]'))
    assert [r["status"] for r in found.orderBy("page_id").collect()] == ["malformed", "malformed", "ok"]


def test_only_objects_are_records_and_numbers_keep_their_digits(spark):
    rows = pages.ingest_pages(_pages(spark, r'["{\"name\": \"X\"}", {"name": "A", "telephone": 2025550101.0}]'))
    assert [(r["name"], r["phone"]) for r in rows.orderBy("record_pos").collect()] == [
        (None, None), ("A", "2025550101")]


NUMBERS_AND_TEXTS = r'''[{"name": "a", "name": 1234567890123.5}, "{\"name\": \"x\"}", {"jobTitle": 2.5e10, "telephone": "1.5E3"},
    {"name": {"k": ["5", 6.10]}, "worksFor": "none", "telephone": 12345678901234567890123456789012345678901234567890}]'''


def test_the_json_type_decides_and_digits_stay(spark):
    want = [("1234567890123.5", None, None, None, None), (None, "25000000000", None, None, "1.5E3"),
            ('{"k":["5",6.10]}', None, None, None, "12345678901234567890123456789012345678901234567890")]
    listed = lambda rows: [tuple(r[c] for c in ("name", "title", "office", "address", "phone")) for r in rows]
    body = NUMBERS_AND_TEXTS.replace("\n", "")
    assert listed(json_drop.ingest_json_lines(_lines(spark, body)).orderBy("item_pos").collect()) == want
    found = pages.ingest_pages(_pages(spark, NUMBERS_AND_TEXTS)).orderBy("record_pos").collect()
    assert listed(found) == [want[0], (None,) * 5, *want[1:]]


def test_elements_are_the_json_they_were(spark):
    arrays = [NUMBERS_AND_TEXTS, '["x", {"a": 1, "a": 2}, null, true, -0.50, "\\u00e9\\n\\"5"]', "[]"]
    got = pages.embedded_value_elements(_pages(spark, *arrays)).orderBy("page_id", "element_pos").collect()
    exact = {"parse_float": str, "parse_int": str, "object_pairs_hook": list}
    assert [(r["page_id"], json.loads(r["element"], **exact)) for r in got] == [
        (i, e) for i, a in enumerate(arrays) for e in json.loads(a, **exact)]


def test_invalid_numbers_stay_invalid(spark):
    bad = ["[01]", "[1 2]", "[{5: 1}]", "[-]", "[1.]", "[.5]", "[+1]", "[1a]", '["a"5]']
    assert {r["status"] for r in pages.extraction_status(_pages(spark, *bad)).collect()} == {"malformed"}
    assert json_drop.json_parse_errors(_lines(spark, *bad)).count() == len(bad)


def test_every_record_of_a_mixed_line_comes_back(spark):
    lines = _lines(spark, '[1, {"name": "A", "x": 1, "x": 2}, {"name": "B"}, "c"]', '{"name": NaN}')
    rows = json_drop.ingest_json_lines(lines).orderBy("item_pos").collect()
    assert [(r["item_pos"], r["name"]) for r in rows] == [(1, "A"), (2, "B")]
    assert [r["line_no"] for r in json_drop.json_parse_errors(lines).collect()] == [1]


def test_schema_inference_reaches_every_level(spark):
    body = '{"a": ' * 20 + "1" + "}" * 20
    assert json_drop.infer_json_schema(_lines(spark, body)).count() == 20


def test_schema_inference_counts_lines_with_repeated_keys_or_long_numbers(spark):
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting, None)
    lines = _lines(spark, '[1, {"a": 1, "a": null}, {"a": 2, "b": {"c": 1, "c": "x"}}, "{}"]',
                   '{"a": 3, "a": 4}', '{"d": ' + "9" * 1200 + "}")
    found = {r["path"]: (r["records"], r["null_values"]) for r in json_drop.infer_json_schema(lines).collect()}
    assert found == {"a": (3, 1), "b": (1, 0), "b.c": (1, 0), "d": (1, 0)}
    assert spark.conf.get(setting, None) == before


def test_unreadable_file_lines_stop_the_read(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"name": "A"}\n{"name": \n')
    with pytest.raises(Exception):
        read_json_records(spark, str(tmp_path)).collect()


def test_a_snapshot_without_employees_keeps_the_marts(spark):
    row = (1, "Ann Lee", "Clerk", "North", "1 Main", "2025550101", None)
    raw = spark.createDataFrame([row], "snapshot_id long, name string, title string, office string, "
                                       "address string, phone string, listed_at timestamp")
    refresh(raw, "2025-01-06 00:00:00")
    with pytest.raises(SnapshotRefused):
        refresh(raw.limit(0), "2025-01-07 00:00:00")
    assert spark.table("mart.dim_employees").count() == 1
    assert spark.table("mart.mart_headcount_by_office").count() == 1
    assert [r["employee_name"] for r in spark.table("staging.stg_employees").collect()] == ["Ann Lee"]
