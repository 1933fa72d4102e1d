"""Near-duplicate documents: SetSketch registers propose pairs, full shingle sets confirm them.

Every document is reduced to the set of its distinct word shingles. A SetSketch
of a set holds, per register, the smallest of the exponentially distributed
hashes of its elements on a logarithmic scale. Sketches of parts merge by
maximum, and two registers agree about as often as their sets overlap. The
search uses that twice: groups of registers (bands) bring similar documents
together, and the counts of larger, smaller and equal registers give a
likelihood estimate of the overlap that discards unlikely pairs. What is left is
confirmed on the full shingle sets.

Groups of copies never turn into all their pairs. Documents with equal sets are
one representative from the start. In a band group every representative is
compared with the group's most copied one. An exact search then looks for links
between the groups that this leaves apart: with all shingles in one order, the first
one that two similar sets share stands near the beginning of both. The order begins
with rare shingles, so few other sets share them. A shingle that many sets turn out to share
is not used to pair them. Its holders are searched once more among themselves, in
an order that puts such shingles last, so the number of pairs stays in proportion to the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import session_conf, ship_package
from ..sources.tables import table_path
from .components import connected, stored
from .words import blocks, mix, owners, set_values, shingle_sets, split_words

REGISTERS = 80
BAND = 4
BASE = 1.001
RATE = 20.0
TOP = 65534
SAMPLE_SHINGLES = 4_000_000
COMMON = 4
CROWDED = 16
FIRST_KEYS = 4
SEARCHES = 5
KNOWN_CROWDED = 1_000_000
SMALL_ID_LIST = 2_000_000
# Texts, or pairs of texts, that a Python step receives at a time; the usual 10,000 take much memory.
BATCH_ROWS = 2000

_FACTORS = np.random.default_rng(977).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def registers(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers (one row per set) of the shingle sets that begin at ``first`` in ``keys``."""
    values = mix(set_values(keys))
    low = np.empty((len(first), REGISTERS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        low[:, i] = np.minimum.reduceat(values * factor, first)
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP + 1).astype("<u2")


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", 1 << 20):
        keys = shingle_sets(split_words(block.column("text"), lower=True), size)
        text = owners(keys)
        present, first, n = np.unique(text, return_index=True, return_counts=True)
        counts, a, b = (np.zeros(block.num_rows, np.int64) for _ in range(3))
        sketches = np.full(block.num_rows, None, object)
        if len(present):
            values = mix(set_values(keys))
            counts[present] = n
            a[present] = np.add.reduceat(values, first).view(np.int64)
            b[present] = np.add.reduceat(mix(values + np.uint64(1)), first).view(np.int64)
            for i, row in zip(present, registers(keys, first), strict=True):
                sketches[i] = row.tobytes()
        columns = [block.column("doc_id"), pa.array(counts), pa.array(a), pa.array(b), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "registers"])


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sets, given their registers (one row each) and sizes."""
    share = (n_left / (n_left + n_right))[:, None]
    other = 1 - share
    above, below = ((left > right).sum(1)[:, None], (left < right).sum(1)[:, None])
    same = left.shape[1] - above - below
    grid = np.linspace(0, 1, 201)[None, :] * np.minimum(share / other, other / share)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(share - other * grid), chance(other - share * grid)
    tiny = 1e-12
    fit = above * np.log(more + tiny) + below * np.log(less + tiny) + same * np.log(np.maximum(1 - more - less, tiny))
    return np.take_along_axis(np.broadcast_to(grid, fit.shape), fit.argmax(1)[:, None], 1)[:, 0]


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb")
            )
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
            keep = pa.array(estimated_similarity(one, two, n, m) >= least)
            yield batch.select(["a", "b"]).filter(keep)


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(blocks(batches, "ta", 1 << 21), "tb", 1 << 21):
        one, two = (shingle_sets(split_words(block.column(c), lower=True), size) for c in ("ta", "tb"))
        total = np.bincount(owners(one), minlength=block.num_rows) + np.bincount(owners(two), minlength=block.num_rows)
        both = np.bincount(owners(np.intersect1d(one, two, assume_unique=True)), minlength=block.num_rows)
        keep = (100 * both >= percent * (total - both)) & (both > 0)
        yield block.select(["a", "b"]).filter(pa.array(keep))


def _confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    side = sets.select("doc_id", "registers", "n_shingles")
    joined = pairs.join(side.toDF("a", "ra", "na"), "a").join(side.toDF("b", "rb", "nb"), "b")
    spread = 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    likely = stored(joined.mapInArrow(partial(_likely, least=percent / 100 - spread), "a long, b long"), "pairs")
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    if wanted.count() <= SMALL_ID_LIST:
        wanted = F.broadcast(wanted)
    texts = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "texts")
    with_texts = likely.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
    return with_texts.mapInArrow(partial(_confirmed, size=size, percent=percent), "a long, b long")


def _banded(sets: DataFrame) -> DataFrame:
    """One row per representative and band, with a key that similar sets are likely to share."""
    width = 2 * BAND
    keys = [
        F.xxhash64(F.lit(i), F.substring("registers", width * i + 1, width)) for i in range(REGISTERS // BAND)
    ]
    return sets.select("doc_id", "copies", "registers", F.posexplode(F.array(*keys)).alias("band", "key"))


def _with_first(banded: DataFrame) -> DataFrame:
    """Pairs of each member of a band group with the group's most copied member."""
    centre = banded.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct((-F.col("copies")).alias("c"), "doc_id")).alias("m")
    )
    centre = centre.filter("n > 1").select("key", F.col("m.doc_id").alias("b"))
    return banded.select("key", F.col("doc_id").alias("a")).join(centre, "key").filter("a <> b").select("a", "b").distinct()


def _shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", 1 << 20):
        keys = shingle_sets(split_words(block.column("text"), lower=True), size)
        yield pa.RecordBatch.from_arrays([pa.array(set_values(keys).view(np.int64))], ["shingle"])


def _common_shingles(docs: DataFrame, total: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a sample of ``docs`` repeats, ascending, and how often; they only order the exact search."""
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, SAMPLE_SHINGLES / total) * (1 << 30))
    counts = docs.filter(part).select("text").mapInArrow(partial(_shingles, size=size), "shingle long").groupBy("shingle").count()
    return _by_shingle(counts.filter(F.col("count") >= COMMON).toArrow())


def _by_shingle(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingle, n = (column.to_numpy() for column in counts.columns)
    order = np.argsort(shingle)
    return shingle[order].astype(np.uint64), n[order]


def _either(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Both lists of shingles and counts as one, with the larger count of each shingle."""
    shingle = np.union1d(one[0], two[0])
    count = np.zeros(len(shingle), np.int64)
    for known, n in (one, two):
        at = np.searchsorted(shingle, known)
        count[at] = np.maximum(count[at], n)
    return shingle, count


def _rarest(batches: Iterator[pa.RecordBatch], size: int, percent: int, common: np.ndarray, often: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The beginning of every set, rare shingles first, that must hold the first one shared with any similar set."""
    for block in blocks(batches, "text", 1 << 20):
        keys = shingle_sets(split_words(block.column("text"), lower=True), size)
        text, values = owners(keys), set_values(keys)
        count = np.zeros(len(keys), np.int64)
        if len(common):
            place = np.minimum(np.searchsorted(common, values), len(common) - 1)
            count = np.where(common[place] == values, often[place], 0)
        values = values[np.lexsort((values, count, text))]
        n = np.bincount(text, minlength=block.num_rows)
        first = np.cumsum(n) - n
        length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
        chosen = values[np.arange(len(values)) - first[text] < length[text]]
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), chosen.view(np.int64))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n), lists], ["doc_id", "n", "rarest"])


def _still_apart(sets: DataFrame, groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of sets in different groups that can be similar enough.

    A pair shares its first shingle either with few others, and is paired there, or with
    many. Then both are among the holders of crowded shingles, which the next search is about.
    """
    ids = sets.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    ids = ids.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    found, crowded, texts = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64)), docs
    for search in range(SEARCHES):
        if search:
            wanted = ids.select("doc_id")
            texts = docs.join(F.broadcast(wanted) if ids.count() <= SMALL_ID_LIST else wanted, "doc_id", "left_semi")
        total = ids.agg(F.sum("n_shingles")).first()[0]
        if not total:
            break
        common, often = _either(_common_shingles(texts, total, size), crowded)
        begin = partial(_rarest, size=size, percent=percent, common=common, often=often)
        rarest = texts.mapInArrow(begin, "doc_id long, n long, rarest array<long>").join(ids.drop("n_shingles"), "doc_id")
        members = stored(rarest, "rarest").select("doc_id", "component", "n", F.posexplode("rarest").alias("at", "key"))
        holders = Window.partitionBy("key")
        apart = F.min("component").over(holders) < F.max("component").over(holders)
        members = stored(members.withColumn("apart", apart).filter("apart").drop("apart"), "members")
        # Members of a key's largest group are never paired with each other, so they are one side of the join only.
        sizes = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
        keys = sizes.groupBy("key").agg(F.max(F.struct("size", "component")).alias("m"), F.sum("size").alias("holders"))
        keys = stored(keys.select("key", F.col("m.component").alias("main"), "holders", (F.col("holders") - F.col("m.size")).alias("others")), "keys")
        many = F.col("others") > (CROWDED if search < SEARCHES - 1 else 1 << 62)
        open_keys = members.join(keys.filter(~many).select("key", "main"), "key")
        # Two sets that share several keys are paired at one of the first few they share, not at each.
        shared_keys = F.array_sort(F.collect_list(F.struct("at", "key", "main")))
        by_set = open_keys.groupBy("doc_id", "component", "n").agg(shared_keys.alias("keys"))
        first = F.transform(F.slice("keys", 1, FIRST_KEYS), lambda k: F.struct(k["at"].alias("at"), k["key"].alias("key")))
        each = by_set.select("doc_id", "component", "n", first.alias("first"), F.explode("keys").alias("k"))
        open_keys = stored(each.select("doc_id", "component", "n", "first", "k.*"), "open")
        one = open_keys.filter("component <> main").alias("one")
        # What two sets share lies behind their first shared shingle in both.
        enough = (100 + percent) * F.least(F.expr("one.n - one.at"), F.expr("two.n - two.at")) >= percent * F.expr("one.n + two.n")
        once = F.expr("one.component <> two.component AND (two.component = one.main OR one.doc_id < two.doc_id)")
        before = F.expr("NOT exists(one.first, f -> f.at < one.at AND array_contains(two.first.key, f.key))")
        pairs = one.join(open_keys.alias("two"), (F.col("one.key") == F.col("two.key")) & once & enough & before)
        pairs = pairs.select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b"))
        found = pairs if found is None else found.union(pairs)
        shared = keys.filter(many)
        ids = stored(ids.join(members.join(shared.select("key"), "key").select("doc_id").distinct(), "doc_id", "left_semi"), "crowds")
        crowded = _either(crowded, _by_shingle(shared.select("key", "holders").orderBy(F.desc("holders"), "key").limit(KNOWN_CROWDED).toArrow()))
    return found.distinct() if found is not None else sets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to, its own included) and ``kept`` (true for
    that document). Documents without words, null texts included, are linked with
    nothing. Repeated rows are copies of each other; a null ``doc_id`` gives a null
    component and is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with session_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        sketches = stored(slim.mapInArrow(partial(_sketch, size=shingle), _SKETCH_SCHEMA), "sketches")
        same = ["n_shingles", "set_a", "set_b"]
        sets = (
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy(*same)
            .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("registers").alias("registers"))
        )
        sets = stored(sets, "sets")
        banded = _banded(sets)
        links = stored(_confirm(_with_first(banded), sets, slim, shingle, percent), "confirmed")
        more = stored(_confirm(_still_apart(sets, connected(links), slim, shingle, percent), sets, slim, shingle, percent), "confirmed")
        groups = connected(links.union(more))
    found = sets.select(*same, F.col("doc_id").alias("id")).join(groups, "id", "left")
    found = found.select(*same, F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.drop("registers")
        .join(found, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, at 85 percent of their five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents", spark)))
