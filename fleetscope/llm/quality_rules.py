"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from fleetscope.llm.text_arrays import SliceHasher, slice_hashes, text_slices, word_bounds
from fleetscope.sources.tables import read_table

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: The trees are fitted on at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares that the trees see, and whether quality may only fall (-1) as they rise.
SHARES = {
    "symbols": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "distinct_words": 0,
    "word_length": 0,
    "capitals": 0,
    "digits": 0,
    "punctuation": 0,
    "line_words": 0,
    "log_words": 0,
}


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SYMBOLS = _table(b"#*$%&|<>")
CAPITALS = _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _table(b"0123456789")
PUNCTUATION = _table(b".,;:!?")


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the marks between each pair of offsets."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[offsets])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys have an equal one before them in the same text, and which have one anywhere in it."""
    order = np.lexsort((keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again, anywhere = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    anywhere[order[1:][same]] = True
    anywhere[order[:-1][same]] = True
    return again, anywhere


def document_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``SHARES`` of each text, one row each; a null text counts as empty."""
    counts, shares = [np.zeros((0, len(COUNTS)), dtype=np.int64)], [np.zeros((0, len(SHARES)))]
    for _, _, data, offsets in text_slices(texts):
        rows = len(offsets) - 1
        starts, ends, at = word_bounds(data, offsets)
        n_words = np.diff(at)
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) if len(ends) else np.zeros(len(data), dtype=bool)
        # Words that touch at a border between texts cancel out there, which leaves them inside.
        word_chars = _per_text(inside & ((data & 0xC0) != 0x80), offsets)
        n_symbols, capitals, digits, points = (_per_text(t[data], offsets) for t in (SYMBOLS, CAPITALS, DIGITS, PUNCTUATION))

        breaks = np.flatnonzero(data == 10)
        line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        line_ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        owner = np.repeat(np.arange(rows), _per_text(data == 10, offsets) + 1)
        with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines = slice_hashes(data, line_starts[with_word], line_ends[with_word])
        owner = owner[with_word]
        n_lines = np.bincount(owner, minlength=rows)
        n_dup_lines = np.bincount(owner, _repeats(lines, owner)[0], rows).astype(np.int64)

        words = slice_hashes(data, starts, ends)
        owner = np.repeat(np.arange(rows), n_words)
        distinct = n_words - np.bincount(owner, _repeats(words, owner)[0], rows).astype(np.int64)
        grams = SliceHasher(words).grams(3)
        within = np.flatnonzero(owner[: len(grams)] == owner[2:]) if len(words) > 2 else np.zeros(0, dtype=np.int64)
        repeated = within[_repeats(grams[within], owner[within])[1]]
        covered = np.zeros(len(words), dtype=bool)
        for i in range(3):
            covered[repeated + i] = True
        n_repeat_words = np.bincount(owner, covered, rows).astype(np.int64)

        counts.append(np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], axis=1))
        of_words, of_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
        shares.append(
            np.stack(
                [
                    n_symbols / of_chars,
                    n_dup_lines / np.maximum(n_lines, 1),
                    n_repeat_words / of_words,
                    distinct / of_words,
                    word_chars / of_words,
                    capitals / of_chars,
                    digits / of_chars,
                    points / of_words,
                    n_words / np.maximum(n_lines, 1),
                    np.log1p(n_words),
                ],
                axis=1,
            )
        )
    return np.concatenate(counts), np.concatenate(shares)


def verdicts(counts: np.ndarray, shares: np.ndarray, model: BoostedTrees | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which documents fail the fixed rules, and which are kept by rules and model."""
    failed = (counts[:, 0] < FEWEST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
    kept = ~failed
    if model is not None and kept.any():
        kept[kept] = model.probability(shares[kept]) >= least
    return failed, kept


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Boosted trees that tell labelled good documents (``quality`` 1) from bad ones (0).

    At most ``most_rows`` labels are used, those with the least hash of their id; a null label is none.
    Returns None where only one class is labelled, so that the fixed rules decide alone.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(most_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = document_statistics(batch.column("text"))[1]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(shares), pa.list_(pa.float64()))], ["label", "shares"])

    # A bounded table of ids and labels, so it is safe to broadcast; the documents stay where they are.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = labelled.mapInArrow(measure, "label double, shares array<double>").toArrow()
    label = rows.column("label").to_numpy()
    if not len(label) or label.min() == label.max():
        return None
    shares = np.stack(rows.column("shares").to_pylist())
    order = np.lexsort((*shares.T, label))  # the same trees whatever the order of the rows
    return fit_boosted_trees(shares[order], label[order], np.array(list(SHARES.values())))


def judge_documents(docs: DataFrame, model: BoostedTrees | None, least: float = 0.5) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed (too short or too repetitive) and kept.

    ``kept`` is false where the fixed rules fail, else the model's verdict at probability ``least``.
    A null text counts as empty and so fails. Other columns are ignored; repeated rows are judged each.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shares = document_statistics(batch.column("text"))
            columns = [*counts.T, *verdicts(counts, shares, model, least)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "kept"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean, kept boolean"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules and a model fitted to ``labels`` keep, with all their columns."""
    model = fit_quality_model(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdicts(*document_statistics(batch.column("text")), model, least)[1]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = read_table(spark, root, "documents")
    return judge_documents(docs, fit_quality_model(docs, read_table(spark, root, "labels")))
