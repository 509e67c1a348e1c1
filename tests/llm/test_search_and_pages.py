"""Vector and code search against a comparison of all rows; page archives read back."""

import base64
import hashlib

import numpy as np
import pytest

from ordgap.llm import jobs, kmeans_tree
from ordgap.llm.hamming import nearest_codes
from ordgap.llm.warc import chunked, read_warc, unchunked, write_warc

from .conftest import write_table


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Clusters, one vector that a third of the rows share, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(scale=0.3, size=16)).astype("f4").tolist()) for i in range(3000)]
    same = rows[7][1]
    rows = [(i, same if i % 3 == 0 else v) for i, v in rows]
    rows += [rows[5], rows[100], (None, same), (3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16),
             (3100, [None] + [1.0] * 15), (3005, [float("inf")] + [1.0] * 15), (3006, [])]
    root = str(tmp_path_factory.mktemp("vectors"))
    write_table(spark, rows, "vec_id long, embedding array<float>", root, "embeddings")
    return root, {i: np.array(v, "f8") for i, v in rows[:3000]}


def test_tree_search_finds_most_true_neighbours(spark, vectors, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "LEAF_ROWS", 60)
    monkeypatch.setattr(kmeans_tree, "BLOCK_ROWS", 256)
    root, points = vectors
    found = {}
    for r in jobs.nearest_embeddings(spark, root).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 100))
    ids, matrix = np.array(list(points)), np.stack(list(points.values()))
    hits = 0
    for query, near in found.items():
        near.sort()
        score = np.sqrt(((matrix - points[query]) ** 2).sum(1))
        assert [n for n, *_ in near] == list(range(1, 11)) and query not in [i for _, i, _ in near]
        assert [s for *_, s in near] == pytest.approx([score[i] for _, i, _ in near], abs=0)
        assert [(s, i) for _, i, s in near] == sorted((s, i) for _, i, s in near)
        score[query] = np.inf
        hits += len({i for _, i, _ in near} & set(ids[np.lexsort([ids, score])[:10]].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_recall_holds_for_queries_outside_a_small_fit_sample(spark, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(kmeans_tree, "LEAF_ROWS", 30)  # one or two fitted vectors in each leaf
    monkeypatch.setattr(kmeans_tree, "CALIBRATION_QUERIES", 30)
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(300, 32)), 20, axis=0) + rng.normal(scale=0.1, size=(6000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "id long, vector array<double>")
    found = {}
    for r in kmeans_tree.nearest_vectors(rows, rows["id"] % 10 == 0, k=10).collect():
        found.setdefault(r["query_id"], set()).add(r["id"])
    assert set(found) == set(range(0, 6000, 10))
    hits = 0
    for query, near in found.items():
        score = ((points - points[query]) ** 2).sum(1)
        score[query] = np.inf
        hits += len(near & set(np.argsort(score)[:10].tolist()))
    assert hits >= 0.93 * 10 * len(found)


def test_few_rows_are_all_returned(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "id long, vector array<double>")
    found = kmeans_tree.nearest_vectors(rows, rows["id"] == 0, k=10).orderBy("rank").collect()
    assert [(r["id"], r["rank"]) for r in found] == [(2, 1), (1, 2)]


def test_code_search_is_exact(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(-2**63, 2**63, 1500)
    codes[::3] = codes[0]  # a third of all rows
    codes[1::6] = codes[0] ^ (1 << rng.integers(0, 60, len(codes[1::6])))
    rows = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(5, int(codes[5])), (None, 1), (9999, None)],
                                 "id long, code long")
    found = {}
    for r in nearest_codes(rows, rows.where("id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["distance"], r["id"]))
    assert set(found) == set(range(0, 1500, 20))
    for query, near in found.items():
        distance = np.bitwise_count((codes ^ codes[query]).view("u8")).tolist()
        assert near == sorted((d, i) for i, d in enumerate(distance) if i != query)[:10]


def test_archived_pages_read_back(spark, tmp_path):
    long = "<p>ß𝄞</p>\r\n\r\n" * 30_000
    pages = [(5, "http://a.example/ x", "<html>one</html>"), (3, None, "<html>one</html>"), (9, "u", long), (12, "u", long),
             (7, "u", None), (8, "u", ""), (3, None, "<html>one</html>"), (None, "u", "<html>one</html>"), (-4, "u", "WARC/1.1\r\n\r\n")]
    write_table(spark, pages, "page_id long, url string, html string", str(tmp_path), "pages")
    expected = []
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    for i, _, html in pages:
        data, original = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, len(data), digest, *(("response", None) if i == original else ("revisit", original))))
    found = jobs.page_archive(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)

    write_warc(spark.read.parquet(f"{tmp_path}/pages.parquet"), f"{tmp_path}/warc", segment_bytes=1000)
    payloads = {r["page_id"]: bytes(r["payload"]).decode() for r in read_warc(spark, f"{tmp_path}/warc").where("payload is not null").collect()}
    assert payloads == {3: "<html>one</html>", 9: long, 7: "", -4: "WARC/1.1\r\n\r\n"}


def test_chunked_framing():
    for payload in (b"", b"x", b"0\r\n\r\n" * 9000):
        assert unchunked(chunked(payload)) == payload
    assert unchunked(b"3;a=b\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_empty_tables_give_no_rows(spark, empty_corpus):
    for job in (jobs.nearest_embeddings, jobs.nearest_binary_codes, jobs.page_archive):
        assert job(spark, empty_corpus).count() == 0
