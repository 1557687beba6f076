"""The page fetcher over URLs from one file."""

import io
import time
import urllib.error
import urllib.request
from email.message import Message

from rollbook.sources.fetch import fetch_pages, http_get


def test_http_get_returns_status_and_text(monkeypatch):
    # Made-up answers in place of the network.
    def opened(request, timeout):
        sent.append((request.full_url, dict(request.header_items()), timeout))
        headers = Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        if request.full_url.endswith("missing"):
            raise urllib.error.HTTPError(request.full_url, 404, "Not Found", headers, io.BytesIO(b"gone"))
        answer = io.BytesIO("caf\u00e9".encode("latin-1"))
        answer.status, answer.headers = 200, headers
        return answer

    sent = []
    monkeypatch.setattr(urllib.request, "urlopen", opened)
    assert http_get("http://example.invalid/a", 5.0, {"headers": "X-Made-Up: yes\nbroken"}) == (200, "caf\u00e9")
    assert http_get("http://example.invalid/missing", 5.0) == (404, "gone")
    assert sent[0] == ("http://example.invalid/a", {"X-made-up": "yes", "Broken": ""}, 5.0) and sent[1][2] == 5.0


def test_urls_of_one_file_are_fetched_by_many_tasks(spark):
    # Made-up URLs for the test; the transport never touches the network.
    def transport(url, timeout_s, options):
        if url.endswith("7"):
            raise TimeoutError("made-up timeout")
        time.sleep(0.001)
        return 200, "page"

    urls = spark.range(0, 400, 1, 1).selectExpr("id as url_id", "concat('http://example.invalid/', id) as url")
    fetched = fetch_pages(urls, transport=transport, tasks=10, connections=4)
    assert fetched.rdd.getNumPartitions() == 10
    rows = fetched.selectExpr("*", "spark_partition_id() as task").collect()
    assert sorted(r["url_id"] for r in rows) == list(range(400))
    assert len({r["task"] for r in rows}) == 10
    assert all((r["html"] is None) == (r["url_id"] % 10 == 7) for r in rows)


def test_a_task_holds_few_pages_at_a_time(spark):
    # Made-up URLs; each answer is the number of requests open at that moment.
    def transport(url, timeout_s, options):
        open_now.append(url)
        time.sleep(0.002)
        count = len(open_now)
        open_now.remove(url)
        return 200, str(count)

    open_now = []
    urls = spark.range(0, 60, 1, 1).selectExpr("id as url_id", "cast(id as string) as url")
    rows = fetch_pages(urls, transport=transport, tasks=1, connections=4).collect()
    assert len(rows) == 60 and max(int(r["html"]) for r in rows) <= 4
