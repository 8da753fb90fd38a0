"""Web archives by round trip, vector links by comparison with all pairs."""

import gzip
import hashlib
import io

import numpy as np
import pytest

from clickwise.llm import vector_links, warc


def test_pages_survive_the_archives(spark, scratch):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://b.example/", "short"), (4, "", "short"), (5, "é\r\n", None)]
    paths = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    found = {r.page_id: r for r in warc.read_archives(warc.normalise_archives(paths, scratch)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }


def test_each_record_becomes_a_member():
    records = [warc.record(i, None, b"x" * i * 1000, "00" * 20, None, "2026-01-01T00:00:00Z") for i in range(4)]
    target = io.BytesIO()
    index = list(warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target))
    for row, record in zip(index, records, strict=True):
        assert gzip.decompress(target.getvalue()[row["offset"] : row["offset"] + row["length"]]) == record


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:20] + rng.normal(size=(20, 16)) * 0.1), *(base[:1] + rng.normal(size=(30, 16)) * 0.05), base[5], base[5]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links.sum(1)).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert found[len(vectors) - 1].component_id <= 5


@pytest.mark.parametrize("groups", [1, 2])
def test_near_copies_alone_are_linked(spark, groups):
    rng = np.random.default_rng(8)
    vectors = np.repeat(np.eye(16)[:groups], 10, axis=0) + rng.normal(size=(10 * groups, 16)) * 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 9, i - i % 10) for i in range(10 * groups)}


def test_pairs_near_the_limit_are_linked(spark):
    rng = np.random.default_rng(9)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one, away = unit(rng.normal(size=(1500, 64))), rng.normal(size=(1500, 64))
    away = unit(away - (away * one).sum(1, keepdims=True) * one)
    cosine = rng.uniform(0.9001, 0.92, (1500, 1))
    vectors = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * away])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sum(r.n_links for r in found) >= 0.95 * len(vectors)


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
