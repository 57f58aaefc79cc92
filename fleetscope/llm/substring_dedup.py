"""Removal of repeated passages, by words and by bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import fm_index, suffix_arrays
from fleetscope.llm.passages import Windows, covered_symbols, shared_windows
from fleetscope.sources.tables import read_table

WINDOW_WORDS, GRAM_WORDS = 50, 8
WINDOW_BYTES, GRAM_BYTES = 50, 20


def _runs(mask: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true values, as pairs."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def _keep(window: int, words: bool):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("kept", "n_symbols", "removed")}
            for text, starts, counts in zip(*(batch.column(k) for k in ("text", "starts", "counts")), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                symbols = data.split() if words else data
                spans: list = []
                if starts.is_valid:
                    covered = covered_symbols(len(symbols), starts.values.to_numpy(), counts.values.to_numpy(), window)
                    spans = _runs(covered).tolist()
                    borders = [0, *(x for span in spans for x in span), len(symbols)]
                    parts = [symbols[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)]
                    kept = b" ".join(w for part in parts for w in part) if words else b"".join(parts)
                else:
                    kept = b" ".join(symbols) if words else symbols
                out["kept"].append(kept)
                out["n_symbols"].append(len(symbols))
                out["removed"].append([{"start": a, "end": b} for a, b in spans])
            kinds = (pa.binary(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True))], ["doc_id", *out])

    return keep


SCHEMA = "doc_id long, kept binary, n_symbols long, removed array<struct<start: long, end: long>>"


def remove_repeated_word_passages(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start in an earlier document.

    Earlier means a smaller ``doc_id``. Windows are compared in the texts as given, not in what
    is left of them. Words are runs without ASCII whitespace, unchanged. Passages that may
    repeat are gathered into shards, each with a compressed FM-index, and every one is
    streamed backwards through its shard's index.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, kept (remaining words joined by one space, UTF-8), n_symbols (words), removed (word spans,
    end exclusive). A null or empty text has no words. A row without an id keeps its text and
    covers nothing; rows that share an id count as one document.
    """
    found = shared_windows(docs, Windows(window, gram, words=True), fm_index.earlier_windows(window))
    return found.mapInArrow(_keep(window, words=True), SCHEMA)


def remove_repeated_byte_passages(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """Remove every byte that lies in ``window`` consecutive bytes which also start in an earlier document.

    As ``remove_repeated_word_passages``, over the UTF-8 bytes of whole texts: ``kept`` holds the remaining
    bytes (a character may be cut), ``n_symbols`` counts bytes. Passages that may repeat are
    compared by suffix arrays of bounded shards.
    """
    found = shared_windows(docs, Windows(window, gram, words=False), suffix_arrays.earlier_windows(window))
    return found.mapInArrow(_keep(window, words=False), SCHEMA)


N_REMOVED = "aggregate(removed, 0L, (n, s) -> n + s.end - s.start) AS n_removed"


def repeated_word_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many lie in 50-word passages of earlier documents, and a digest of the rest."""
    result = remove_repeated_word_passages(read_table(spark, root, "documents"))
    return result.select("doc_id", F.col("n_symbols").alias("n_words"), F.expr(N_REMOVED), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document, how many lie in 50-byte strings of earlier documents, and a digest of the rest."""
    result = remove_repeated_byte_passages(read_table(spark, root, "documents"))
    return result.select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), F.expr(N_REMOVED), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
