"""The text preparation jobs on small tables with odd rows, against brute force. All texts are made up for the tests."""

import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from matchlens.llm import (
    content_lines,
    language,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    permutation_index,
    personal_data,
    token_counts,
)
from matchlens.llm.components import connected
from matchlens.llm.cutting_stock import cutting_patterns
from matchlens.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, score double, size string, rank int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    words = np.random.default_rng(seed).integers(0, 4000, n)
    return " ".join(f"w{w}" for w in words)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    return {
        1: base,
        2: base,
        3: base.replace(base.split()[50], "changed"),
        4: None,
        5: "",
        6: " \n\t ",
        7: "Short text",
        8: "short  TEXT",
        9: prose(2, 6000),
        10: prose(3, 30) + "\n" + " ".join(base.split()[20:90]) + "\n" + prose(4, 30),
        11: "same same same " * 30,
        12: "x" * 70_000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None, "odd", i) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_runs_without_white_space():
    texts = ["a  bb\tA\n", None, "", "é x y", "z" * 600_000 + " a"]
    found = split_words(pa.array(texts), lower=True)
    want = [(t or "").encode().lower().split() for t in texts]
    assert found.counts.tolist() == [len(w) for w in want]
    flat = list(itertools.chain.from_iterable(want))
    for i, j in itertools.combinations(range(len(flat)), 2):
        assert (found.hashes[i] == found.hashes[j]) == (flat[i] == flat[j])


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    smallest = {i: min(j for j in sets if j == i or (sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))) for i in sets}
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), smallest[r.doc_id], smallest[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_copies_are_found_among_many_texts_on_one_template(spark):
    rng, template, texts = np.random.default_rng(5), prose(80, 400).split(), []
    for i in range(400):
        one = list(template)
        for at in rng.choice(400, 4, replace=False):
            one[at] = f"a{i}-{at}"
        two = list(one)
        for at in rng.choice(400, 5, replace=False):
            two[at] = f"b{i}-{at}"
        texts += [" ".join(one), " ".join(two)]
    sets = [{tuple(w[i : i + 5]) for i in range(396)} for w in map(str.split, texts)]
    close = [i for i in range(0, 800, 2) if 100 * len(sets[i] & sets[i + 1]) >= 85 * len(sets[i] | sets[i + 1])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert len(close) > 300 and [i for i in close if group[i] != group[i + 1]] == []


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    text = prose(95, 200).split()
    changed = [f"x{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(text)]
    table = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()] == [1]


def test_packing_is_an_exact_round_trip(docs, empty, texts):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        pieces = sorted({(r.start, bytes(r.ids), r.ids_crc32) for r in rows if r.doc_id == i})
        assert b"".join(p[1] for p in pieces) == want.tobytes()
        assert all(zlib.crc32(ids) == crc for _, ids, crc in pieces)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE
    assert packing.pack_documents(empty, path).count() == 0


def test_patterns_waste_little():
    sizes = np.arange(1, 101)
    demand = np.random.default_rng(0).integers(0, 400, 100)
    patterns, times = cutting_patterns(sizes[demand > 0], demand[demand > 0], 256)
    assert (times @ patterns == demand[demand > 0]).all() and (patterns @ sizes[demand > 0] <= 256).all()
    assert times.sum() <= 1.02 * (demand * sizes).sum() / 256 + 1


def test_tokens_by_line_add_up(docs, empty):
    path = vocabulary(token_counts.VOCABULARY)
    for r in token_counts.count_tokens(docs, path).collect():
        assert sum(r.line_tokens) == r.n_tokens
    assert token_counts.count_tokens(empty, path).count() == 0
    counts, crossing = token_counts.attribute(np.array([3, 2, 4, 1]), np.array([0, 4, 6, 10]))
    assert (counts.tolist(), crossing) == ([2, 0, 2], 2)


def test_quality_keeps_prose_and_drops_shouting(spark, empty):
    good = [(i, "\n".join(prose(100 * i + j, 25) for j in range(4)), 1) for i in range(30)]
    bad = [(i, "\n".join(prose(100 * i + j, 25).upper().replace(" ", "!! ") for j in range(4)), 0) for i in range(30, 60)]
    table = spark.createDataFrame([*good, *bad, (60, None, None), (61, "a b c", None)], "doc_id long, text string, quality int")
    kept = {r.doc_id for r in content_lines.content_quality(table, table.select("doc_id", "quality")).filter("kept").collect()}
    assert kept == set(range(30))
    assert content_lines.content_quality(empty, table.select("doc_id", "quality")).count() == 0


def test_languages_on_held_out_texts(spark, empty):
    # Each invented language has its own 300 words of eight letters.
    letters = np.random.default_rng(6).integers(97, 123, (3, 300, 8)).astype(np.uint8)

    def speak(name, seed):
        words = letters["abc".index(name)][np.random.default_rng(seed).integers(0, 300, 60)]
        return " ".join(w.tobytes().decode() for w in words)

    table = spark.createDataFrame([(i, speak("abc"[i % 3], i), "abc"[i % 3]) for i in range(90)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, speak("b", 177)), (5, "½ ² ①")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, table).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "b", 5: "und"}
    assert {r.lang_pred for r in language.identify_languages(odd, empty).collect()} == {"und"}


def test_personal_data_equals_plain_patterns(spark):
    # The addresses, numbers and the token below are made up for this test.
    texts = [
        "ü mail a.b@c.de-f@g.hi and x@y@z.com", "1.2.3.4.5.6.7.8 999.1.1.1 010.0.0.255", "card 4111 1111-1111 1111, 4111 1111 1111 1112",
        "+1 (678) 555-5272 +12 3", None, "", "DE89370400440532013000 token = " + "0f" * 20, "9 " * 5000, "a" * 50_000 + "@",
    ]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data(table).collect()}
    for i, text in enumerate(texts[:-1]):
        for kind, pattern in zip(("email", "ip"), patterns, strict=True):
            want = [m.span() for m in re.finditer(pattern, text or "") if kind == "email" or all(int(p) < 256 for p in m[0].split("."))]
            assert [(s["start"], s["end"]) for s in rows[i].base if s["kind"] == kind] == want
    assert (rows[2].n_card, rows[3].n_phone) == (1, 1)
    assert [s["kind"] for s in rows[6].found] == ["iban", "secret"]
    clean = {r.doc_id: r.text for r in personal_data.redacted(table).collect()}
    assert clean[3] == "[PHONE] +12 3" and clean[4] is None and clean[6] == '[IBAN] token = [SECRET]'


def test_mixing_lowers_toxic_and_keeps_clean(spark, empty):
    rows = [(i, prose(i, 50) + (" vile nasty" if i % 4 == 0 else ""), "toxic" if i % 4 == 0 else "clean") for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, None)], "doc_id long, text string, label string")
    rates = {r.doc_id: r for r in mixing.mixing_rates(table, table, {"clean": 0.95, "toxic": 0.05}).collect()}
    assert all(rates[i].copies == 1 for i in range(200) if i % 4)
    assert sum(rates[i].rate for i in range(0, 200, 4)) < 15
    assert mixing.mixing_rates(empty, table.limit(0), {"clean": 1.0}).count() == 0


def test_mixing_thins_a_domain_that_outweighs_the_others(spark):
    rows = [(i, prose(i, 50) + (" junk spam" if i % 5 else " calm plain"), "noisy" if i % 5 else "clean") for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    rates = mixing.mixing_rates(table, table, {"clean": 0.95, "noisy": 0.05}).collect()
    assert all(r.copies == 1 for r in rates if r.doc_id % 5 == 0)
    noisy = sum(r.rate * r.words for r in rates if r.doc_id % 5)
    assert 0.04 < noisy / sum(r.rate * r.words for r in rates) < 0.06


@pytest.mark.parametrize("trie_tokens", [ngram_model.TRIE_TOKENS, 400, 8])
def test_model_scores_equal_the_formula(docs, empty, texts, trie_tokens):
    rows = ngram_model.score_texts(docs, "doc_id % 2 = 1", trie_tokens).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    learnt = [tokens[i] for i in [*texts, 7] if i % 2]
    words = [w for t in learnt for w in t]
    pairs = [p for t in learnt for p in zip([0, *t], t, strict=False)]
    n, m = len(words), ngram_model.BACKOFF
    for r in rows:
        known = set(words)
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(tokens[r.doc_id]), n, r.doc_id % 2 == 0)
        assert r.n_known == sum(w in known for w in tokens[r.doc_id])
        chance = [(words.count(w) + 0.5) / (n + 0.5 * (len(set(words)) + 1)) for w in tokens[r.doc_id][:200]]
        if len(tokens[r.doc_id]) <= 200:
            before = [0, *tokens[r.doc_id][:-1]]
            score = sum(
                np.log10((pairs.count((b, w)) + m * p) / (words.count(b or None) + m))
                for b, w, p in zip(before, tokens[r.doc_id], chance, strict=True)
            )
            assert r.base_score == pytest.approx(sum(np.log10(chance))) and r.score == pytest.approx(score, abs=1e-3 * len(before))
    assert len(rows) == len(texts) + 1 and ngram_model.score_texts(empty, "true").count() == 0


def test_pointers_read_back():
    values = np.sort(np.random.default_rng(3).integers(0, 100_000, 500))
    assert (ngram_model.EliasFano(values).get(np.arange(500)) == values).all()


def test_near_duplicates_hand_few_texts_at_a_time_to_python(spark, monkeypatch):
    name, seen, stored = "spark.sql.execution.arrow.maxRecordsPerBatch", set(), near_duplicates.stored
    before = spark.conf.get(name)
    monkeypatch.setattr(near_duplicates, "stored", lambda *args: (seen.add(int(spark.conf.get(name))), stored(*args))[1])
    table = spark.createDataFrame([(1, prose(70, 60)), (2, prose(70, 60)), (3, prose(71, 60))], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}
    assert max(seen) <= 2000 and spark.conf.get(name) == before


def test_parts_of_scores_are_packed_so_that_they_compress():
    random = np.random.default_rng(5)
    text, known = np.sort(random.integers(0, 3000, 4000)), random.integers(0, 2, 4000)
    parts = ngram_model._parts(text, known, random.normal(size=4000), random.normal(size=4000))[0]
    packed = ngram_model._packed(parts)
    assert (ngram_model._unpacked(packed) == parts).all()
    codec = pa.Codec("lz4")
    assert len(codec.compress(packed)) < 0.9 * len(codec.compress(parts.tobytes()))


def test_neighbours_reach_the_needed_recall(spark):
    points = np.random.default_rng(8).normal(size=(1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0, None] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(table, "vec_id % 50 = 0").collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150
    assert permutation_index.nearest_neighbours(table.limit(0), "true").count() == 0


def test_words_get_the_same_ids_as_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    encoder = packing.WordEncoder(path)
    texts = ["Plain words, then. a.b,c", "don't I'LL, it's.'s ,.x", "É. straße İx ABC..", "a***,--\nb|c <|endoftext|>. ok,", "x" * 200 + ".", ""]
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(encoder.encode(texts)) == whole


def test_very_long_blanks_have_the_ids_of_the_whole_text():
    encoding = token_counts._encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))[0]
    for blank in (" ", "\n", "\u3000", " \n"):
        for text in (f"a b{blank * 120_000}c d", blank * 120_000, f"{blank * 120_000}, x{blank * 120_000}"):
            assert token_counts.token_ids(encoding, text).tolist() == encoding.encode(text)
    assert len(token_counts.token_ids(encoding, "a" + " " * 1_200_000 + "b")) > 2


def test_stages_decide_by_document_id(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    kept = spark.createDataFrame([(1,), (1,), (None,)], "doc_id long")
    assert sorted(r.text for r in corpus_pipeline._only(docs, kept).collect()) == ["a", "b"]
