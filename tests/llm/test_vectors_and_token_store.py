"""Whitening, vector codes and the token store against brute force, on small made-up tables with odd rows."""

import collections
import hashlib
import os
import zlib

import numpy as np
import pytest

from matchlens.llm import packing, token_store, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, x string, code int, n int, component string"


def table(spark, points, odd=True):
    rows = [(i, [float(v) for v in p], i % 3 or None, None, 1, 2, "c") for i, p in enumerate(points)]
    width = len(points[0]) if len(points) else 4
    bad = [None, [], [float("nan")] * width, [float("inf")] * width, [None] * width, [1.0] * (width + 1)]
    rows += [(1000 + i, v, 5, None, 1, 2, "c") for i, v in enumerate(bad)] if odd else []
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def stored_vectors(tmp_path):
    def write(frame):
        frame.write.parquet(str(tmp_path / "embeddings.parquet"))
        return str(tmp_path)

    return write


def points(n, width, seed=0):
    found = np.random.default_rng(seed).normal(size=(n, width)) * np.linspace(1, 3, width)
    return np.concatenate([found, found[:5], np.repeat(found[:1], n // 2, axis=0)])


def test_whitened_vectors_equal_a_full_eigendecomposition(spark):
    given = points(300, 40)
    rows = sorted(whitening.whitened(table(spark, given)).collect(), key=lambda r: (r.vec_id, r.component))
    x = np.floor(256 * given).astype(int)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    want = (x - distinct.mean(0)) @ (vectors[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    n, sums = len(distinct), distinct.sum(0)
    assert [r.deviation for r in rows[::4]] == [int(((n * v - sums) ** 2).sum()) for v in x]
    assert [r.explained for r in rows[:4]] == pytest.approx((values[:-5:-1] / values.sum()).tolist())
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9


def test_few_directions_give_few_components(spark):
    line = table(spark, np.outer(np.arange(10), np.ones(6)))
    assert {r.component for r in whitening.whitened(line).collect()} == {1}
    assert whitening.whitened(table(spark, np.ones((3, 6)))).count() == 0
    assert whitening.whitened(table(spark, np.zeros((0, 4)))).count() == 0
    assert whitening.whitened(table(spark, np.zeros((0, 4)), odd=False)).count() == 0


@pytest.mark.parametrize(("count", "width"), [(200, 16), (7, 11)])
def test_vector_codes_equal_plain_rounds(spark, stored_vectors, count, width):
    given = points(count, width, 1)
    rows = vector_codes.embedding_codes(spark, stored_vectors(table(spark, given))).collect()
    parts = np.array_split(np.floor(4096 * given).astype(int), 8, axis=1)
    books = [p[:16].copy() for p in parts]

    def nearest(part, book):
        distance = ((part[:, None] - book[None]) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(6):
        for part, book in zip(parts, books, strict=True):
            found = nearest(part, book)[0]
            for j in set(found.tolist()):
                book[j] = part[found == j].sum(0) // (found == j).sum()
    found, error = zip(*map(nearest, parts, books), strict=True)
    error = sum(error).tolist()
    by_label = collections.Counter()
    for i, e in enumerate(error):
        by_label[i % 3 or None] += e
    want = [(i, "".join(f"{f[i]:02x}" for f in found), e, by_label[i % 3 or None]) for i, e in enumerate(error)]
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    assert sorted(tuple(r) for r in rows) == [(*w, digest) for w in want]


def test_no_vectors_give_no_codes(spark, stored_vectors):
    assert vector_codes.embedding_codes(spark, stored_vectors(table(spark, np.zeros((0, 4)), odd=False))).count() == 0


def test_every_key_gets_a_slot_of_its_own():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    function = token_store.PerfectHash.from_bytes(token_store.PerfectHash.build(keys).to_bytes())
    assert sorted(function.slots(keys).tolist()) == list(range(5000))


def test_stored_tokens_are_read_back_by_key(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "BUCKET_KEYS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = {i: f"text number {i} " * (i % 7) for i in range(200)} | {200: None, 201: "", 202: "long " * 50_000, -5: "first"}
    repeated = [(7, f"copy {i}", "x") for i in range(150)] + [(7, "same", "x")] * 20 + [(None, "without id", None), (None, None, None)]
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), *repeated], "doc_id long, text string, ids string").repartition(5)
    store = f"file:{tmp_path}/store"
    rows = token_store.read_tokens(token_store.write_tokens(docs, path, store), store).collect()
    assert len(rows) == docs.count() == len({(r.doc_id, r.copy) for r in rows})
    assert {r.copy for r in rows if r.doc_id == 7} == set(range(171))
    tokenizer, at = Tokenizer.from_file(path), 0
    known = collections.Counter((r.doc_id, r.text) for r in docs.collect())
    ids = {key: np.array([*tokenizer.encode(key[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for key in known}
    assert collections.Counter((r.doc_id, bytes(r.ids)) for r in rows) == collections.Counter((k[0], ids[k]) for k in known.elements())
    rows.sort(key=lambda r: r.start)
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids) // 4, zlib.crc32(r.ids))
        at += r.n_tokens
    order = [r.doc_id for r in rows if r.doc_id is not None]
    assert order == sorted(order) and rows[0].doc_id is None
    foreign = spark.createDataFrame([(9999, 0), (7, 171), (3, 0), (3, 0)], "doc_id long, copy long")
    assert [r.doc_id for r in token_store.read_tokens(foreign, store).collect()] == [3]


def test_an_empty_table_gives_an_empty_store(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    store = str(tmp_path / "store")
    keys = token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, store)
    assert token_store.read_tokens(keys, store).count() == 0
