import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rollbook import jobs
from rollbook.sources import pages as page_ops
from tests import brute


def rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def collected(df):
    return sorted(tuple(r) for r in df.collect())


def key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_extraction_status(spark, table_dir):
    want = brute.extraction_status(rows(table_dir, "directory_pages"))
    got = jobs.extraction_status(spark, table_dir)
    assert got.columns == ["page_id", "snapshot_id", "status", "records"]
    assert collected(got) == sorted(want)


def test_ingest_directory_pages(spark, table_dir):
    want = brute.page_listings(rows(table_dir, "directory_pages"))
    got = jobs.ingest_directory_pages(spark, table_dir)
    assert got.columns == list(jobs.PAGE_LISTING_COLUMNS)
    assert sorted(map(key, got.collect())) == sorted(map(key, want))


def test_extract_offices(spark, table_dir):
    want = brute.offices(rows(table_dir, "directory_pages"))
    got = jobs.extract_offices(spark, table_dir)
    assert got.columns == ["page_id", "snapshot_id", "office_pos", "name"]
    assert sorted(map(key, got.collect())) == sorted(map(key, want))


def test_embedded_value_elements(spark, table_dir):
    want = sorted((p, i, json.dumps(e, sort_keys=True))
                  for p, i, e in brute.elements(rows(table_dir, "directory_pages")))
    got = jobs.embedded_value_elements(spark, table_dir)
    assert got.columns == ["page_id", "element_pos", "element"]
    assert sorted((p, i, json.dumps(json.loads(e), sort_keys=True))
                  for p, i, e in got.collect()) == want


# Made-up pages for the test, one per edge case of the extraction rules.
ODD_PAGES = [
    (1, 200, 'x.value("employees", [{"name": "A ]", "telephone": 2025550101}]);'),
    (2, 200, 'x.value("offices", [{"name": "O"}]).value("employees", [])'),
    (3, 503, "Service unavailable"),
    (4, None, None),
    (5, 200, "x.value('employees', [{\"name\": \"B\"}])"),
    (6, 200, 'x.value("employees", [{"name": "C"}, {"name": "D"'),
    (7, 200, 'x.value("employees", null).value("offices", [{"name": "E"}])'),
    (8, 200, 'x.value("employees", [{\'name\': "F"}])'),
    (9, 200, 'x.value("employees", [{"name": "G\\u00e9", "worksFor": null, "extra": [1, 2]}]) tail ]'),
    (10, 200, 'x.value("employees", [{"name": "H", "address": {"streetAddress": "1 ] St"}},'
              ' 3, "s"])'),
    (11, 200, 'nothing here'),
    (12, 200, 'x.value("employees", "no array here")'),
]


@pytest.fixture
def odd_pages(spark):
    return spark.createDataFrame(
        [(pid, 100, f"https://example.test/p{pid}", None, code, html) for pid, code, html in ODD_PAGES],
        "page_id bigint, snapshot_id bigint, url string, fetched_at timestamp, "
        "status_code int, html string")


def test_odd_pages_status(odd_pages):
    pages = [dict(page_id=p, snapshot_id=100, status_code=c, html=h) for p, c, h in ODD_PAGES]
    got = collected(page_ops.extraction_status(odd_pages))
    assert got == sorted(brute.extraction_status(pages))
    status = {r[0]: r[2] for r in got}
    assert status[1] == "ok" and status[3] == "fetch_error" and status[4] == "fetch_error"
    assert status[5] == "no_marker" and status[6] == "malformed" and status[8] == "malformed"
    assert status[11] == "no_marker" and status[12] == "no_array"


def test_odd_pages_listings(odd_pages):
    pages = [dict(page_id=p, snapshot_id=100, status_code=c, html=h) for p, c, h in ODD_PAGES]
    got = sorted(map(key, page_ops.ingest_pages(odd_pages).collect()))
    assert got == sorted(map(key, brute.page_listings(pages)))
    by_page = {(int(r[1]), int(r[2])): r for r in got}
    assert by_page[(1, 0)][3] == "A ]" and by_page[(1, 0)][7] == "2025550101"
    assert by_page[(9, 0)][3] == "Gé" and by_page[(9, 0)][5] == ""
    assert by_page[(10, 0)][6] == "1 ] St"
    assert (10, 1) in by_page and (10, 2) in by_page


def test_odd_pages_offices(odd_pages):
    pages = [dict(page_id=p, snapshot_id=100, status_code=c, html=h) for p, c, h in ODD_PAGES]
    got = sorted(map(key, page_ops.extract_offices(odd_pages).collect()))
    assert got == sorted(map(key, brute.offices(pages)))
    assert ("7", "100", "0", "E") in got


def test_strict_ingest_refuses_bad_pages(spark, odd_pages):
    # The made-up pages above, landed in a fresh folder with no manifests.
    landing = tempfile.mkdtemp(prefix="rollbook-pages-", dir=os.environ.get("TMPDIR", "/tmp"))
    odd_pages.write.parquet(f"{landing}/directory_pages.parquet")
    spark.createDataFrame([], "snapshot_id bigint, source string, path string, "
                              "run_ts timestamp, arrived_at timestamp"
                          ).write.parquet(f"{landing}/snapshot_manifests.parquet")
    with pytest.raises(ValueError, match="cannot be extracted"):
        jobs.ingest_directory_pages(spark, landing, strict=True)
    lenient = jobs.ingest_directory_pages(spark, landing)
    pages = [dict(page_id=p, snapshot_id=100, status_code=c, html=h) for p, c, h in ODD_PAGES]
    assert sorted(map(key, lenient.collect())) == sorted(map(key, brute.page_listings(pages)))
