"""N-gram Jaccard join: near-duplicate documents by word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.groups import connected_groups
from fleetscope.llm.text_arrays import SliceHasher, scramble, slice_hashes, text_slices, word_bounds
from fleetscope.session import cut_lineage
from fleetscope.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: MinHash values by band: a pair at 0.8 shares no band once in 14,000 times.
BANDS, ROWS = 24, 5
VALUES = BANDS * ROWS
#: Values compared at a time, and the posterior probability of reaching the threshold below which a pair is dropped.
STEP = 12
TOLERANCE = 1e-4
#: In buckets of up to so many texts all pairs become rows. Larger ones first compare each text with a few of them,
#: then blocks of texts with each other.
ALL_PAIRS_UP_TO = 16
HUBS = 4
#: Texts in a block, and their bytes.
BLOCK_TEXTS = 2048
BLOCK_BYTES = 16 << 20

_random = np.random.default_rng(20)
XOR, FACTORS = _random.integers(0, 1 << 64, (2, VALUES), dtype=np.uint64) | np.uint64(1)


def text_shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the word shingles of each text, by slice: (first row, end row, hashes, row offsets).

    Words are runs without ASCII whitespace. A text of fewer than five words is one shingle, without words none.
    """
    for first, end, data, offsets in text_slices(column):
        starts, ends, at = word_bounds(data, offsets)
        hasher = SliceHasher(slice_hashes(data, starts, ends))
        n_words = np.diff(at)
        counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
        rows = np.append(0, np.cumsum(counts))
        begin = np.arange(rows[-1]) + np.repeat(at[:-1] - rows[:-1], counts)
        yield first, end, hasher.slices(begin, np.minimum(begin + SHINGLE, np.repeat(at[1:], counts))), rows


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        minima = np.zeros((len(batch), VALUES), dtype=np.uint64)
        some = np.zeros(len(batch), dtype=bool)
        for first, end, shingles, rows in text_shingles(texts):
            filled = first + np.flatnonzero(np.diff(rows))
            some[filled] = True
            for i in range(VALUES if len(filled) else 0):
                minima[filled, i] = np.minimum.reduceat((shingles ^ XOR[i]) * FACTORS[i], rows[filled - first])
        values = scramble(minima)
        bands = np.zeros((len(batch), BANDS), dtype=np.uint64)
        for row in range(ROWS):
            bands = scramble(bands + values[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
        keys = [hashlib.sha256(b" ".join(t.as_buffer().to_pybytes().split())).digest() if x else None for t, x in zip(texts, some, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(keys, pa.binary()),
                pa.array([v.tobytes() for v in (values >> np.uint64(48)).astype(np.uint16)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, BANDS * len(batch) + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
            ],
            ["doc_id", "text_key", "signature", "bands", "n_bytes"],
        )


def fewest_matches(similarity: float, tolerance: float) -> list[int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With a uniform prior, the probability that the similarity is at least t after m matches among n
    is that of at most m successes in n + 1 trials of chance t.
    """
    fewest = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def _prune(similarity: float, tolerance: float):
    """Compare signatures a few values at a time; pairs that have become improbable leave at once."""
    fewest = fewest_matches(similarity, tolerance)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, VALUES) for c in ("signature_a", "signature_b"))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), dtype=np.int64)
            for step, least in enumerate(fewest):
                part = slice(step * STEP, (step + 1) * STEP)
                matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return prune


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``bucket`` of texts that share a band with others, the bucket's size ``n`` and its ``hubs``."""
    members = texts.select("doc_id", F.explode("bands").alias("bucket"))
    hub = lambda i: F.min(F.struct(F.xxhash64("doc_id", "bucket", F.lit(i)), "doc_id"))["doc_id"]
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.array(*map(hub, range(HUBS))).alias("hubs")).where("n > 1")
    return members.join(sizes, "bucket")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs a < b: all of small buckets, and each text of a large one with its hubs."""
    small = shared.where(F.col("n") <= ALL_PAIRS_UP_TO).select("bucket", "doc_id")
    within = small.withColumnRenamed("doc_id", "a").join(small.withColumnRenamed("doc_id", "b"), "bucket").where("a < b").select("a", "b")
    across = shared.where(F.col("n") > ALL_PAIRS_UP_TO).select("doc_id", F.explode("hubs").alias("hub")).where("doc_id <> hub")
    return within.union(across.select(F.least("doc_id", "hub"), F.greatest("doc_id", "hub"))).distinct()


def _in_blocks(members: DataFrame, group: str, n_blocks: Column) -> DataFrame:
    """Deal the members of each group into blocks and repeat them for every pair of blocks (``x`` <= ``y``) with theirs."""
    dealt = members.withColumn("n_blocks", n_blocks.cast("int")).withColumn("block", F.expr(f"CAST(pmod(xxhash64(doc_id, {group}), n_blocks) AS INT)"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return dealt.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).drop("n_blocks", "other")


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks of a pair; a block paired with itself is on both sides."""
    block = table.column("block").to_numpy()
    return np.flatnonzero(block == table.column("x")[0].as_py()), np.flatnonzero(block == table.column("y")[0].as_py())


def _prune_blocks(similarity: float, tolerance: float):
    """Likely pairs of two blocks, from different classes, by the same steps as for single pairs."""
    fewest = fewest_matches(similarity, tolerance)

    def prune(table: pa.Table) -> pa.Table:
        left, right = _sides(table)
        ids, classes = table.column("doc_id").to_numpy(), table.column("class").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, VALUES)
        pairs = []
        for i in left:
            alive = right[classes[right] != classes[i]]
            matches = np.zeros(len(alive), dtype=np.int64)
            for step, least in enumerate(fewest):
                part = slice(step * STEP, (step + 1) * STEP)
                matches = matches + (values[alive, part] == values[i, part]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            pairs.append((np.full(len(alive), ids[i]), ids[alive]))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (ids[:0], ids[:0])
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return prune


def _missed_pairs(shared: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float, tolerance: float) -> DataFrame:
    """Likely pairs in large buckets whose texts are in different classes so far."""
    large = shared.where(F.col("n") > ALL_PAIRS_UP_TO).select("doc_id", "bucket", "n")
    large = large.join(groups, large["doc_id"] == groups["node"], "left").select("doc_id", "bucket", "n", F.coalesce("group", "doc_id").alias("class"))
    mixed = large.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most").select("bucket")
    members = _in_blocks(large.join(mixed, "bucket"), "bucket", F.ceil(F.col("n") / BLOCK_TEXTS))
    members = members.join(texts.select("doc_id", "signature"), "doc_id")
    return members.groupBy("bucket", "x", "y").applyInArrow(_prune_blocks(similarity, tolerance), "a long, b long").distinct()


def _link_blocks(similarity: float):
    """Exact links between the texts of two blocks, from a product of text-by-shingle matrices.

    For each text their number, and the least id that its links within the two blocks lead to.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table.column("doc_id").to_numpy(), return_index=True)[1])
        left, right = _sides(table)
        sets = []
        for column in table.column("text").chunks:
            for _, _, shingles, rows in text_shingles(column):
                sets += [np.unique(shingles[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
        sizes = np.array([len(s) for s in sets])
        of_text = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, texts_with = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of a single text are in no intersection.
        several = texts_with[shingle] > 1
        of_text, shingle = of_text[several], (np.cumsum(texts_with > 1) - 1)[shingle[several]]
        order = np.argsort(shingle, kind="stable")
        of_text, shingle = of_text[order], shingle[order]
        n_shingles = int(shingle[-1]) + 1 if len(shingle) else 0
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        for first in range(0, n_shingles, BLOCK_TEXTS):
            part = slice(*np.searchsorted(shingle, [first, first + BLOCK_TEXTS]))
            has = np.zeros((len(sets), min(BLOCK_TEXTS, n_shingles - first)), dtype=np.float32)
            has[of_text[part], shingle[part] - first] = 1
            common += has[left] @ has[right].T
        linked = common >= similarity * (sizes[left][:, None] + sizes[right] - common.astype(np.float64))
        linked &= left[:, None] != right

        counts = np.zeros(len(sets), dtype=np.int64)
        counts[right] = linked.sum(axis=0)
        counts[left] = linked.sum(axis=1)
        # Rows are in the order of their ids, so the least row number is the least id.
        least, before = np.arange(len(sets)), None
        while linked.any() and not np.array_equal(least, before):
            before = least.copy()
            least[left] = np.minimum(least[left], np.where(linked, least[right], len(sets)).min(axis=1))
            least[right] = np.minimum(least[right], np.where(linked, least[left][:, None], len(sets)).min(axis=0))
        ids = table.column("doc_id").to_numpy()
        return pa.table({"doc_id": ids, "n": counts, "least": ids[least]})

    return link


def _links(groups: DataFrame, texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Compare all texts of each group exactly; every text is shuffled once to its group, in large groups once for each block."""
    members = groups.select(F.col("node").alias("doc_id"), F.col("group").alias("class")).union(groups.select("group", "group").distinct())
    members = members.join(texts.select("doc_id", "n_bytes"), "doc_id")
    sizes = members.groupBy("class").agg(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES).alias("blocks"))
    blocks = _in_blocks(members.drop("n_bytes").join(sizes, "class"), "class", F.ceil("blocks")).drop("blocks")
    return blocks.join(docs, "doc_id").groupBy("class", "x", "y").applyInArrow(_link_blocks(similarity), "doc_id long, n long, least long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and n_copies.

    Documents are linked if the Jaccard similarity of their five-word shingles reaches ``similarity``; a class is what links
    connect, named by its least doc_id. Equal word sequences are one text, compared once: ``n_copies``
    counts its documents, ``n_links`` the other texts it is linked to. Likely pairs come from MinHash bands: their signatures
    are compared step by step, and a pair leaves when the posterior probability of reaching the threshold
    falls below ``tolerance``. In a bucket of very many different texts each is first compared with a few of them,
    which connects copies of one text, and then blocks of texts that are not connected yet with each other.
    Within each group of texts that likely pairs connect, all are compared exactly, block by block.

    A document without words is a class of its own. Rows without an id belong to the class of an equal
    text, if any. Ids should be unique; repeated rows are returned each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(docs.mapInArrow(_signatures, "doc_id long, text_key binary, signature binary, bands array<long>, n_bytes long"))
    copies = signed.where("text_key IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    texts = signed.join(copies.select(F.col("text_key").alias("key"), "first"), F.expr("text_key = key AND doc_id = first"))
    texts = cut_lineage(texts.select("doc_id", "signature", "bands", "n_bytes").dropDuplicates(["doc_id"]))

    signature = lambda side: texts.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}"))
    shared = cut_lineage(_shared_buckets(texts))
    likely = _first_pairs(shared).join(signature("a"), "a").join(signature("b"), "b").mapInArrow(_prune(similarity, tolerance), "a long, b long")
    groups = connected_groups(likely)
    missed = cut_lineage(_missed_pairs(shared, texts, groups, similarity, tolerance))
    if not missed.isEmpty():
        groups = connected_groups(groups.union(missed))

    links = cut_lineage(_links(groups, texts, docs, similarity))
    n_links = links.groupBy(F.col("doc_id").alias("first")).agg(F.sum("n").alias("n_links"))
    classes = copies.join(n_links, "first", "left").join(connected_groups(links.select("doc_id", "least")).withColumnRenamed("node", "first"), "first", "left")
    joined = signed.select("doc_id", "text_key").join(classes, "text_key", "left")
    return joined.select("doc_id", F.coalesce("group", "first", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the least id of their class of near duplicates; rows without an id stay."""
    others = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("duplicate")).distinct()
    return docs.join(others, docs["doc_id"] == others["duplicate"], "left_anti")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
