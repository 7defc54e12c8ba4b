"""Revisit resolution on a few made-up captures."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from indicio.llm.revisits import canonical_url, resolve_revisits

START = datetime(2024, 3, 1, 23, 0)


def test_urls_of_one_page_are_equal(spark):
    urls = ["http://www.Example.com:80/a/?b=2&utm_source=x&a=1#top", "https://example.com/a?a=1&b=2", "example.com/a/?a=1&b=2"]
    assert {r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()} == {"example.com/a?a=1&b=2"}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://x.org/a", 0, 200, {"ETag": "v1", "Server": "s", "Date": "d0"}, "h1"),
            (2, "https://x.org/a#z", 30, 304, {"etag": "v1", "date": "d1", "server": "other"}, None),  # same day
            (3, "http://x.org/a", 3 * 1440, 304, {"etag": "W/v1"}, None),  # days later, as a weak tag
            (4, "http://x.org/a", 4 * 1440, 200, {"ETag": "v2"}, "h2"),
            (5, "http://x.org/a", 4 * 1440, 304, {"etag": "v1"}, None),  # at the time of 4, so still 1
            (6, "http://x.org/a", 4 * 1440 + 1, 304, {"etag": "v1"}, None),
            (7, "http://x.org/b", 9, 304, None, None), (8, None, 9, 304, {}, None), (9, "http://x.org/a", None, 304, {}, None),
            (10, "http://x.org/a", 1, 404, {}, None), (6, "http://x.org/a", 4 * 1440 + 1, 304, {"etag": "v1"}, None)]
    table = [(i, u, None if m is None else START + timedelta(minutes=m), s, h, d, "x") for i, u, m, s, h, d in rows]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, page string"
    captures = spark.createDataFrame(table, schema)
    out = resolve_revisits(captures).collect()
    assert sorted((r.record_id, r.refers_to, r.outcome) for r in out if r.record_id != 6) == [
        (2, 1, "resolved"), (3, 1, "resolved"), (5, 1, "resolved"), (7, None, "missing"), (8, None, "missing"), (9, None, "missing")]
    assert [r.outcome for r in out if r.record_id == 6] == ["changed", "changed"]
    assert next(r.headers for r in out if r.record_id == 2) == {"etag": "v1", "server": "s", "date": "d1"}
    assert resolve_revisits(captures.limit(0)).count() == 0
