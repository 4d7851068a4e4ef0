import gzip
import hashlib
import io

import pytest

from claimsight.llm import jobs
from claimsight.llm.warc import parse_records, read_captures, write_archives
from claimsight.llm.workspace import Workspace


def expected(pages, least=1000):
    last = {}
    for page_id, html in pages:
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    out = []
    for page_id, html in pages:
        data = (html or "").encode()
        original = last[html or ""] if len(data) >= least else page_id
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(),
                    "response" if original == page_id else "revisit", None if original == page_id else original))
    return sorted(out, key=str)


def test_whole_table(spark, small_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, jobs.warc_round_trip(spark, small_dir).collect()), key=str) == expected(pages)


def test_odd_pages(spark, tmp_path):
    long = "ä\r\n\r\nWARC/1.1\r\n" * 200
    pages = [(1, None, None), (2, "http://a/\r\nX: y", ""), (3, "u", long), (4, "u", long), (5, None, long), (6, "u", "short"), (7, "u", "short"), (6, "u", "short")]
    pages_df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, jobs.warc_round_trip(spark, str(tmp_path)).collect()), key=str)
    assert got == expected([(i, html) for i, _, html in pages])


def test_empty_table(spark):
    space = Workspace(spark, "test")
    folder = f"{space.path}/archives"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z")
    assert read_captures(space, folder).count() == 0


def test_cut_archive_is_an_error():
    whole = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 5\r\n\r\nabc"
    with pytest.raises(ValueError):
        list(parse_records(gzip.open(io.BytesIO(gzip.compress(whole)))))
