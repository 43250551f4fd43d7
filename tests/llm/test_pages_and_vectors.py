"""Page archives, URL verdicts and vector search against plain versions, on small rows."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from demandlab.llm.nearest import nearest_neighbours
from demandlab.llm.url_filter import RULES, judge_urls
from demandlab.llm.warc import archive_pages, read_chunks, write_archive

PAGES = "page_id bigint, url string, html string, digest string"


def test_archives_keep_payloads_and_refer_to_repeats(spark):
    html = ["WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n" * 9, None, "", "é\r\n\r\n", "é" * 999, "é" * 999, "é"]
    pages = spark.createDataFrame([(i, "u\r\nx", h, "x") for i, h in enumerate(html)], PAGES)
    rows = {r.page_id: r for r in archive_pages(pages, chunk_chars=100, least_bytes=1).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 4) if i == 5
                                                             else ("response", None))
    assert archive_pages(pages.where("page_id < 0")).count() == 0


def test_empty_pages_repeat_each_other_too(spark):
    pages = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate(["a", None, "", "b", ""])], PAGES)
    rows = sorted(archive_pages(pages, least_bytes=0).collect())
    assert [(r.page_id, r.record_type, r.refers_to) for r in rows] == [
        (0, "response", None), (1, "response", None), (2, "revisit", 1), (3, "response", None),
        (4, "revisit", 1)]


def test_chunks_join_to_the_payload_and_take_linear_time(spark, tmp_path):
    texts = ["💡é\n" * 1000, "x" * 100, "y" * 101]
    pages = spark.createDataFrame([(i, "u", t, "x") for i, t in enumerate(texts)], PAGES)
    write_archive(pages, str(tmp_path / "small"), chunk_chars=100)
    chunks = read_chunks(spark, str(tmp_path / "small")).orderBy("page_id", "chunk").collect()
    assert [b"".join(c.data for c in chunks if c.page_id == i) for i in range(3)] == [
        t.encode() for t in texts]
    assert [sum(c.page_id == i for c in chunks) for i in range(3)] == [30, 1, 2]
    seconds = []
    for size in (4, 4, 32):  # million characters; the first run warms up
        page = spark.range(1).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                     F.expr(f"repeat('0123456789é ', {size * 10 ** 6 // 12})").alias("html"))
        start = time.perf_counter()
        write_archive(page, str(tmp_path / f"{size}-{len(seconds)}"))
        seconds.append(time.perf_counter() - start)
    assert seconds[2] < 16 * seconds[1]  # eight times the size; square time would be 64 times


def test_rules_decide_first_and_templates_the_rest(spark):
    urls = [None, "", "x", "a://B.NET/?q", "a://net", "http://example.net/en/1", "http://o.org/fr/",
            "http://badexample.com/de/"]
    urls += [f"http://shop.test/{'deal' if i % 3 else 'help'}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], PAGES)
    rules = (*RULES, ("block", "shop.test", "/deal/1"), ("allow", "shop.test", "/help/1"))
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [rows[i].verdict for i in range(8)] == ["allow"] * 3 + ["block"] + ["allow"] * 4
    assert (rows[3].host, rows[3].path, rows[3].rule) == ("b.net", "/", "net/")
    by_template = {rows[i].path.split("/")[1]: rows[i].verdict for i in range(8, 308)
                   if rows[i].rule is None}
    assert by_template == {"deal": "block", "help": "allow"}


def test_templates_reach_urls_without_labels(spark):
    """Few unknown urls among blocked ones are blocked; a host that is mostly unknown is spared."""
    urls = [f"http://example.com/de/page/{i}" for i in range(200)] + [
        f"http://example.com/extra/page/{i}" for i in range(3)]
    urls += [f"http://www.example.com/{'de' if i % 10 == 0 else 'en'}/{i}" for i in range(200)]
    urls += [f"http://o.org/fr/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], PAGES)
    free = judge_urls(pages).where("rule is null")
    got = {(r.host, r.verdict) for r in free.select("host", "verdict").distinct().collect()}
    assert got == {("example.com", "block"), ("www.example.com", "allow")}
    assert judge_urls(pages.where("page_id < 0")).count() == 0


def test_neighbours_have_exact_distances_and_high_recall(spark):
    draw = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(600, 20)))]
    rows += [(600 + i, rows[100][1]) for i in range(30)]  # many copies of a query
    rows += [(700, None), (800, [0.0] * 20), (900, [float("nan")] * 20), (1000, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    usable = {i: np.array(v) for i, v in rows[:630]}
    hits = total = 0
    for query in (i for i in usable if i % 100 == 0):
        distance = {i: float(np.sqrt(((v - usable[query]) ** 2).sum()))
                    for i, v in usable.items() if i != query}
        want = sorted(distance, key=lambda i: (distance[i], i))[:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in got)
        hits += len({r.vec_id for r in got} & set(want))
        total += 10
        if query == 100:
            assert [r.vec_id for r in got] == list(range(600, 610))
    assert hits / total >= 0.9
    assert nearest_neighbours(vectors.where("vec_id < 0"), vectors.where("vec_id < 0")).count() == 0


def test_few_vectors_are_all_neighbours(spark):
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(9, 64)))]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(vectors, vectors).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in range(9) for b in range(9)
                                                       if a != b}
    assert len(found) == 72
