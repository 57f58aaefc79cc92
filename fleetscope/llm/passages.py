"""Passages that documents share: which windows of a document also start in an earlier one.

A window is ``window`` consecutive symbols (words or bytes) of one document. Comparing
every window with every other would shuffle the corpus many times over, so the work is
cut down without losing any match:

1. Each window names one of its short grams as its anchor, by an order of grams that is
   the same everywhere, so equal windows have the same anchor at the same place.
   Neighbouring windows mostly agree, and form one run. Very common grams come last in
   the order: only windows made of nothing else use them, and such windows are few.
2. Runs meet by anchor. Of runs with equal text all but the earliest document's are
   covered. This is a pre-aggregation: it also happens inside each batch before the shuffle,
   so a text with millions of copies sends one row per batch.
3. Different texts under one anchor may still share some windows. Only these passages
   are fetched and handed, shard by shard, to an index that finds what they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text_arrays import SliceHasher, scramble, slice_hashes, text_slices, word_bounds
from fleetscope.session import cut_lineage

#: A gram with more than this share of all grams is common; so at most 1/share are.
COMMON_SHARE = 1 / 20_000
#: Runs that meet in one task, and passages indexed together, on average.
RUNS_PER_BUCKET = 1_500_000
PASSAGES_PER_SHARD = 40_000

#: (symbols, passage offsets, document of each passage) -> whether an earlier document
#: has the window from each symbol on.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What counts as a shared passage."""

    window: int
    gram: int
    words: bool
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.words:
            return data, offsets
        starts, ends, word_offsets = word_bounds(data, offsets)
        return slice_hashes(data, starts, ends), word_offsets


def _is_common(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Positions of common grams: a small bit table first, then the sorted list."""
    if not len(common):
        return np.zeros(0, dtype=np.int64)
    mask = np.uint64((1 << 20) - 1)
    table = np.zeros(1 << 20, dtype=bool)
    table[(common & mask).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(grams & mask).astype(np.int64)])
    at = np.searchsorted(common, grams[maybe]).clip(max=len(common) - 1)
    return maybe[common[at] == grams[maybe]]


def find_runs(symbols: np.ndarray, offsets: np.ndarray, spec: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor and text hash."""
    n, window = len(symbols), spec.window
    if n < window:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hasher = SliceHasher(symbols)
    grams = hasher.grams(spec.gram)
    order = grams >> np.uint64(33)
    order[_is_common(grams, spec.common)] |= np.uint64(1 << 31)
    least = (order << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = window - spec.gram + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: reach - span], least[span - reach :])
    lengths = np.diff(offsets)
    ends = np.repeat(offsets[1:], lengths)[: len(least)]
    whole = np.flatnonzero(ends >= np.arange(window, window + len(least)))
    if not len(whole):
        return find_runs(symbols[:0], offsets[:0], spec)
    anchors = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    opens = np.ones(len(whole), dtype=bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1] + 1)
    first = np.flatnonzero(opens)
    counts = np.diff(np.append(first, len(whole)))
    starts = whole[first]
    return starts, counts, grams[anchors[first]], hasher.slices(starts, starts + counts - 1 + window)


def common_grams(docs: DataFrame, spec: Windows) -> tuple[np.ndarray, int]:
    """Grams that make up more than ``COMMON_SHARE`` of the corpus (sorted), and the number of symbols.

    Every document counts. A gram with such a share of the corpus has it in some batch as
    well, so each batch reports only its own common ones. Bytes are counted at every
    eighth position.
    """
    step = 1 if spec.words else 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, total = [], 0
            for _, _, data, offsets in text_slices(batch.column("text")):
                symbols, _ = spec.symbols(data, offsets)
                total += len(symbols)
                parts.append(SliceHasher(symbols).grams(spec.gram)[::step].copy())  # a view would keep all grams in memory
            grams, n = np.unique(np.concatenate([*parts, np.zeros(0, dtype=np.uint64)]), return_counts=True)
            often = n > max(4, COMMON_SHARE * n.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *grams[often].view(np.int64)], pa.int64()), pa.array([total, *n[often]], pa.int64())], ["gram", "n"]
            )

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.col("gram").isNull().desc(), F.col("n").desc()).limit(int(1 / COMMON_SHARE) + 1).collect()
    total = rows[0]["n"] if rows else 0
    common = [r["gram"] for r in rows[1:] if r["n"] * step > COMMON_SHARE * total / 2]
    return np.sort(np.array(common, dtype=np.int64).view(np.uint64)), total


def _later_copies(docs: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by keys and document; in it, where a new key begins and which rows have an earlier document."""
    order = np.lexsort((docs, *keys))
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = docs[order][np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    return order, opens, docs[order] > first


RUN_FIELDS = {"docs": np.int64, "starts": np.int32, "counts": np.uint16, "anchors": np.uint32, "texts": np.uint64}
FOUND_FIELDS = {name: RUN_FIELDS[name] for name in ("docs", "starts", "counts", "anchors")}


def _pack(name: str, values: np.ndarray) -> bytes:
    """Values of one field, first the low bytes of all and the high ones last, which compress well; documents as steps from one to the next."""
    values = np.diff(values, prepend=values.dtype.type(0)) if name == "docs" else np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(name: str, packed: pa.Scalar) -> np.ndarray:
    kind = np.dtype(RUN_FIELDS[name])
    planes = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(kind.itemsize, -1)
    values = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(values) if name == "docs" else values


def _packed_groups(key: str, groups: np.ndarray, fields: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per group with its packed fields, from rows sorted by group."""
    cuts = np.unique(groups, return_index=True)[1]
    ends = np.append(cuts, len(groups))[1:]
    columns = [pa.array([_pack(k, v[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary()) for k, v in fields.items()]
    return pa.RecordBatch.from_arrays([pa.array(groups[cuts].astype(np.int32), pa.int32()), *columns], [key, *fields])


def _unpacked(batches: Iterator[pa.RecordBatch], fields: dict[str, type]) -> list[np.ndarray]:
    parts: dict[str, list[np.ndarray]] = {k: [] for k in fields}
    for batch in batches:
        for name in fields:
            parts[name] += [_unpack(name, x) for x in batch.column(name)]
    return [np.concatenate(x) for x in parts.values()]


def _runs_by_bucket(spec: Windows, buckets: int):
    """Runs of a batch, packed by the bucket of their anchor; a text hash of 0 marks runs that are known to be covered."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            ids, known = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)
            parts = []
            for first, _, data, offsets in text_slices(batch.column("text")):
                symbols, at = spec.symbols(data, offsets)
                starts, counts, anchors, texts = find_runs(symbols, at, spec)
                row = np.searchsorted(at, starts, side="right") - 1
                keep = known[first + row]
                parts.append([x[keep] for x in (ids[first + row], starts - at[row], counts, anchors, texts)])
            if not parts:
                continue
            docs, starts, counts, anchors, texts = (np.concatenate(x) for x in zip(*parts, strict=True))
            texts |= np.uint64(1)
            order, _, later = _later_copies(docs, texts)
            texts[order[later]] = 0
            bucket = (anchors % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((starts, docs, bucket))
            values = (docs, starts, counts, anchors >> np.uint64(32), texts)
            yield _packed_groups("bucket", bucket[order], {k: v[order].astype(t) for (k, t), v in zip(RUN_FIELDS.items(), values, strict=True)})

    return pack


def _by_document(docs: np.ndarray, **lists: np.ndarray) -> pa.RecordBatch:
    """One row per document with lists, from rows sorted by document."""
    cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, dtype=np.int64)
    offsets = pa.array(np.append(cuts, len(docs)), pa.int32())
    columns = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in lists.values()]
    return pa.RecordBatch.from_arrays([pa.array(docs[cuts], pa.int64()), *columns], ["doc_id", *lists])


def _meet(buckets: int):
    """Runs of one bucket, packed by document: covered ones, and open ones, whose anchor has other texts too."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, starts, counts, keys, texts = _unpacked(batches, RUN_FIELDS)
        covered = texts == 0
        order, opens, later = _later_copies(docs, texts, keys)
        opens &= ~covered[order]
        later |= covered[order]
        new_anchor = np.append(True, keys[order][1:] != keys[order][:-1])
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, weights=opens)[group] > 1
        part = (scramble(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        for rows, is_open in ((order[later], False), (order[~later & several], True)):
            rows = rows[np.lexsort((starts[rows], docs[rows], part[rows]))]
            found = _packed_groups("part", part[rows], {k: v[rows] for k, v in zip(FOUND_FIELDS, (docs, starts, counts, keys), strict=True)})
            yield found.append_column("open", pa.array([is_open] * len(found), pa.bool_()))

    return meet


def _runs_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a part, with lists of its runs."""
    docs, starts, counts, anchors = _unpacked(batches, FOUND_FIELDS)
    order = np.argsort(docs, kind="stable")
    for rows in np.split(order, np.searchsorted(docs[order], docs[order][1 << 20 :: 1 << 20])):
        yield _by_document(docs[rows], starts=starts[rows], counts=counts[rows].astype(np.int32), anchors=anchors[rows].astype(np.int64))


def _passages(spec: Windows, shards: int):
    """The text of each open run, as symbols, with the shard of its anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("anchors").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column("text")):
                symbols, at = spec.symbols(data, offsets)
                rows = batch.slice(first, end - first)
                lists = [rows.column(k) for k in ("starts", "counts", "anchors")]
                starts, counts, anchors = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
                row = np.repeat(np.arange(end - first), lists[0].value_lengths().to_numpy(zero_copy_only=False))
                begin = at[row] + starts
                texts = [symbols[b:e].tobytes() for b, e in zip(begin, begin + counts - 1 + spec.window, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchors % shards).astype(np.int32)), pa.array(ids[first + row]), pa.array(starts), pa.array(texts, pa.binary())],
                    ["shard", "doc_id", "start", "symbols"],
                )

    return cut


def _compare(spec: Windows, index: Index):
    """Windows of one shard's passages that an earlier document has too."""
    width = 8 if spec.words else 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        docs, starts = (table.column(k).to_numpy() for k in ("doc_id", "start"))
        texts = table.column("symbols").to_pylist()
        offsets = np.append(0, np.cumsum([len(x) // width for x in texts]))
        symbols = np.frombuffer(b"".join(texts), dtype=np.uint64 if spec.words else np.uint8)
        shared = np.flatnonzero(index(symbols, offsets, docs))
        row = np.searchsorted(offsets, shared, side="right") - 1
        at = starts[row] + shared - offsets[row]
        opens = np.append(True, (row[1:] != row[:-1]) | (shared[1:] != shared[:-1] + 1)) if len(row) else np.zeros(0, dtype=bool)
        first = np.flatnonzero(opens)
        counts = np.diff(np.append(first, len(row)))
        by_doc = np.argsort(docs[row[first]], kind="stable")
        yield _by_document(docs[row[first]][by_doc], starts=at[first][by_doc].astype(np.int32), counts=counts[by_doc].astype(np.int32))

    return compare


def shared_windows(docs: DataFrame, spec: Windows, index: Index) -> DataFrame:
    """``docs`` (doc_id, text) with ``starts`` and ``counts``: runs of windows that start in a document with a smaller id.

    Both lists are null where there are none, as for null ids. Documents should have ids
    of their own; rows that repeat an id are taken as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common, symbols = common_grams(docs, spec)
    spec = Windows(spec.window, spec.gram, spec.words, common)
    buckets = 1 + int(2 * symbols / (spec.window - spec.gram + 2) / RUNS_PER_BUCKET)
    binary = lambda fields: ", ".join(f"{k} binary" for k in fields)
    lists = "doc_id long, starts array<int>, counts array<int>"
    runs = docs.mapInArrow(_runs_by_bucket(spec, buckets), f"bucket int, {binary(RUN_FIELDS)}")
    # Packed, as a row for each document of each bucket would make far more rows than there are documents.
    met = cut_lineage(runs.groupBy("bucket").applyInArrow(_meet(buckets), f"part int, {binary(FOUND_FIELDS)}, open boolean"))
    of_documents = lambda found: found.groupBy("part").applyInArrow(_runs_of_documents, f"{lists}, anchors array<long>")

    still_open = met.where("open")
    n_open = still_open.agg(F.sum(F.octet_length("starts"))).first()[0] or 0
    shards = 1 + n_open // np.dtype(FOUND_FIELDS["starts"]).itemsize // PASSAGES_PER_SHARD
    passages = docs.join(of_documents(still_open), "doc_id", "left").mapInArrow(
        _passages(spec, shards), "shard int, doc_id long, start int, symbols binary"
    )
    compared = passages.groupBy("shard").applyInArrow(_compare(spec, index), lists)
    both = _per_document(of_documents(met.where("NOT open")).drop("anchors").unionByName(compared))
    return docs.join(both, "doc_id", "left")


def _per_document(runs: DataFrame) -> DataFrame:
    lists = [c for c in runs.columns if c != "doc_id"]
    return runs.groupBy("doc_id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in lists))


def covered_symbols(length: int, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which of a document's symbols lie in a covered window."""
    change = np.zeros(length + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0
