"""Alignment of two tokenizers' tokens over the same texts, and how often their ids end together."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fleetscope.session import cut_lineage
from fleetscope.sources.tables import read_table

#: The split pattern of byte-level vocabularies whose files name only "use_regex".
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Steps of the merge that one piece takes.
PIECE_STEPS = 1 << 16
#: Texts are aligned in slices of about this many characters.
SLICE_CHARS = 1 << 20


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary in JSON, without special tokens."""

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        special = {token["content"] for token in content["added_tokens"]}
        # Letters up to 255 stand for their own byte, the others in order for the bytes that are left.
        own = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        others = sorted(c for c in ByteLevel.alphabet() if ord(c) >= 256)
        byte_of = {chr(b): b for b in own} | dict(zip(others, sorted(set(range(256)) - own), strict=True))
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.pieces[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentencepiece model, which puts the blank before a text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.pieces.append(bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def merge_path_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two ascending arrays stands after every ``steps`` steps, as indexes into both.

    The merge is a path through the grid of ``a`` and ``b``; a binary search along each diagonal finds where the
    path crosses it, for all diagonals at once. Of equal values, that of ``a`` goes first.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        goes_first = np.zeros(len(diagonals), dtype=bool)
        goes_first[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low = np.where(open_ & goes_first, middle + 1, low)
        high = np.where(open_ & ~goes_first, middle, high)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into two ascending arrays without repeats at which they hold the same value.

    The merge is cut into pieces of equal work, each worked out alone. Where a border parts two equal values, the piece
    after it has the second one, and so also looks at the value of ``a`` before the border.
    """
    found_a, found_b = [], []
    for (a_from, a_to), (b_from, b_to) in zip(*map(pairwise, merge_path_cuts(a, b, steps)), strict=True):
        a_from = max(0, a_from - 1)
        part_a, part_b = a[a_from:a_to], b[b_from:b_to]
        if len(part_a) and len(part_b):
            at = np.searchsorted(part_a, part_b)
            same = part_a[np.minimum(at, len(part_a) - 1)] == part_b
            found_a.append(at[same] + a_from)
            found_b.append(np.flatnonzero(same) + b_from)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


class _Aligner:
    """Aligns slices of texts; the names of ids and the lengths of tokens are looked up in tables."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.sides = ByteLevelTokenizer(vocabulary), PieceTokenizer(model)
        self.lengths = [np.array([len(p) for p in side.pieces]) for side in self.sides]
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.lengths)))]

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids and ends of both sides' tokens, the texts lying back to back, and each text's offsets into them."""
        encoded = [side.encode(texts) for side in self.sides]
        for i, text in enumerate(texts):
            data = b" " + text.encode()
            if not text or any(b"".join(map(side.pieces.__getitem__, ids[i])) != data for side, ids in zip(self.sides, encoded, strict=True)):
                for ids in encoded:
                    ids[i] = []
        out = []
        for ids, lengths in zip(encoded, self.lengths, strict=True):
            flat = np.fromiter((t for row in ids for t in row), dtype=np.int64)
            out += [flat, np.cumsum(lengths[flat]), np.cumsum([0, *map(len, ids)])]
        return tuple(out)

    def rows(self, texts: list[str]) -> Iterator[tuple]:
        ids_a, ends_a, texts_a, ids_b, ends_b, texts_b = self._tokens(texts)
        last_a, last_b = common_ends(ends_a, ends_b)  # the last tokens of each group
        groups = np.searchsorted(last_a, texts_a)
        pairs = ids_a[last_a] * len(self.sides[1].pieces) + ids_b[last_b]
        # The names in order: those of a group's A tokens, then those of its B tokens.
        n = len(self.names) // 3
        names = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        marked_a, marked_b = ids_a.copy(), ids_b.copy()
        marked_a[last_a] += n
        marked_b[last_b] += 2 * n
        names[np.arange(len(ids_a)) + np.repeat(np.append(0, last_b[:-1] + 1)[: len(last_b)], np.diff(last_a, prepend=-1))] = marked_a
        names[np.arange(len(ids_b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = marked_b
        for i in range(len(texts)):
            (a, a_end), (b, b_end), (g, g_end) = texts_a[i : i + 2], texts_b[i : i + 2], groups[i : i + 2]
            text = "".join(map(self.names.__getitem__, names[a + b : a_end + b_end].tolist()))[:-1]
            yield a_end - a, b_end - b, text, pairs[g:g_end]


ALIGNED = "doc_id long, n_a long, n_b long, groups_sha256 string, pairs array<long>"


def _align(vocabulary: bytes, model: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(vocabulary, model)
        for batch in batches:
            first, size = 0, 0
            lengths = [len(t.as_buffer() or b"") for t in batch.column("text")]
            for row, length in enumerate(lengths):
                size += length
                if size >= SLICE_CHARS or row == len(lengths) - 1:
                    part = batch.slice(first, row + 1 - first)
                    rows = list(aligner.rows([t or "" for t in part.column("text").to_pylist()]))
                    n_a, n_b, texts, pairs = zip(*rows, strict=True)
                    digests = [t and hashlib.sha256(t.encode()).hexdigest() for t in texts]
                    offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    links = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs), pa.int64()))
                    arrays = [part.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests, pa.string()), links]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_a", "n_b", "groups_sha256", "pairs"])
                    first, size = row + 1, 0

    return align


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each pair in one partition."""
    pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        new, n = np.unique(batch.column("pairs").flatten().to_numpy(zero_copy_only=False), return_counts=True)
        pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def _look_up(table):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            links = batch.column("pairs")
            at = np.searchsorted(pairs, links.flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum([0, *links.value_lengths().to_numpy(zero_copy_only=False)])
            sums = [np.concatenate([[0], np.cumsum(column[at])])[ends] for column in (best, counts)]
            columns = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b")}
            columns |= {"n_groups": pa.array(np.diff(ends)), "n_links": pa.array(np.diff(ends))}
            columns |= {"n_best": pa.array(np.diff(sums[0])), "count_sum": pa.array(np.diff(sums[1])), "groups_sha256": batch.column("groups_sha256")}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return look_up


def align_tokenizers(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Align the tokens of a byte-level BPE (A, ``vocabulary`` in JSON) and a sentencepiece model (B) in each text.

    Both encode a blank and the text. Byte offsets at which tokens of both end cut a text into groups; the two tokens that
    end there are a link. The two sides' token ends are merged in pieces of equal work, cut by binary searches on the
    diagonals of the merge path, so that one very long text needs no more memory than many short ones.

    Returns one row per row of ``docs`` (doc_id and text; other columns are ignored): doc_id, n_a, n_b, n_groups, n_links,
    n_best (links whose id pair is the most frequent one of its B id, ties included), count_sum (links in the corpus of each
    link's id pair, added up) and groups_sha256, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``. Texts that are null,
    empty or not given back exactly by both tokenizers have no tokens: zeros and an empty digest. Repeated rows count each.

    The table of id pairs is collected and broadcast. Of two tokens that end together one ends with the other, so there are at
    most as many pairs as both vocabularies have bytes: under a million here, whatever the corpus.
    """
    spark = docs.sparkSession
    aligned = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(vocabulary, model), ALIGNED))
    found = aligned.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, counts = (found.column(c).to_numpy() for c in ("pair", "n"))
    b_ids = pairs % sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    most = np.zeros(b_ids.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(most, b_ids, counts)
    table = spark.sparkContext.broadcast((pairs, counts, (counts == most[b_ids]).astype(np.int64)))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(_look_up(table), schema)


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the folder ``tokenizers`` (default: TOKENIZER_DIR).

    The files are read here and sent along, so executors need no copy of the folder.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return align_tokenizers(read_table(spark, root, "documents"), *files)
