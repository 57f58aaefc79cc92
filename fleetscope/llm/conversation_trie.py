"""Prefix trie of conversations: which openings they share, and how many words sharing them saves."""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import cut_lineage

#: Turns, counted once per conversation, that the subtree of a shard's root holds at most.
SHARD_TURNS = 10_000
#: Messages that a task's queue keeps in memory.
QUEUE_ENTRIES = 1_000_000
#: Ids that are joined to one text before they are hashed in order.
CHUNK_IDS = 10_000

TOTALS = ("n_children", "n_leaves", "saved_tokens")
NODE = "depth long, key1 long, key2 long, parent1 long, parent2 long, conv_id long, n_convs long, top boolean, n_children long, n_leaves long, saved_tokens long"


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role, text, length (turns of the conversation) and part, for every turn.

    Turns go by ``turn`` (null first), then role and text; null roles and texts become empty. All turns are sorted into ranges, so
    a huge conversation is spread over several of them; ``part`` names the range. Rows without conv_id are left out.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "row"]
    ranges = (
        conversations.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    # The id counts the rows of a partition, whose number stands in its upper bits.
    ordered = cut_lineage(ranges.select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")).withColumn("part", F.shiftright("at", 33)))
    runs = ordered.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"), F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    return ordered.join(runs, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("position"), "role", "text", "length", "part")


def _memberships(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """A row for each conversation and each of its prefixes: keys of the prefix and of its parent, and words of the last turn.

    A prefix's key is the XOR of its turns' hashes, each taken with the turn's position. So it can be put together from
    parts of a conversation, and the parent's key is what is left without the last turn.
    """
    turns = number_turns(conversations)
    digest = F.md5(F.concat_ws(":", "position", F.length("role"), F.concat("role", "text")))
    half = lambda start: F.conv(F.substring(digest, start, 16), 16, -10).cast("long")
    turns = turns.select("conv_id", "part", "position", "length", half(1).alias("own1"), half(17).alias("own2"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    per_part = turns.groupBy("conv_id", "part").agg(F.bit_xor("own1").alias("all1"), F.bit_xor("own2").alias("all2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("conv_id", "part", *(F.coalesce(F.bit_xor(f"all{i}").over(earlier), F.lit(0)).alias(f"carried{i}") for i in (1, 2)))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    keyed = turns.join(carried, ["conv_id", "part"]).withColumns({f"key{i}": F.bit_xor(f"own{i}").over(so_far).bitwiseXOR(F.col(f"carried{i}")) for i in (1, 2)})
    prefixes = keyed.select("conv_id", F.col("position").alias("depth"), "length", "key1", "key2", *(F.col(f"key{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"parent{i}") for i in (1, 2)), "words")

    lengths = turns.where("position = 1").select("conv_id", "length")
    if ids is not None:
        lengths = lengths.union(ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long"))).groupBy("conv_id").agg(F.max("length").alias("length"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return cut_lineage(prefixes.union(lengths.select("conv_id", zero, "length", zero, zero, none, none, zero)))


class SpillingQueue:
    """A priority queue of number tuples, smallest first; what doesn't fit in memory waits in sorted files of this task."""

    def __init__(self, width: int, most: int = QUEUE_ENTRIES):
        self.record, self.most = struct.Struct(f"{width}q"), most
        self.heap: list[tuple] = []
        self.files: list[tuple] = []  # the first entry of each file, and the file

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.most:
            file = tempfile.TemporaryFile()
            file.writelines(self.record.pack(*e) for e in sorted(self.heap))
            file.seek(0)
            self.heap = []
            self._next_of(file, len(self.files))

    def _next_of(self, file, number: int) -> None:
        if record := file.read(self.record.size):
            heapq.heappush(self.files, (self.record.unpack(record), number, file))
        else:
            file.close()

    def pop_matching(self, start: tuple) -> Iterator[tuple]:
        """Take out the entries that begin with ``start``, which none may precede."""
        while True:
            if self.heap and self.heap[0][: len(start)] == start:
                yield heapq.heappop(self.heap)
            elif self.files and self.files[0][0][: len(start)] == start:
                entry, number, file = heapq.heappop(self.files)
                self._next_of(file, number)
                yield entry
            else:
                return


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up subtrees. Nodes come deepest first; each sends its totals forward in time, to when its parent comes."""
    queue = SpillingQueue(5)
    for batch in batches:
        columns = batch.to_pydict()
        totals = []
        for depth, key1, key2, parent1, parent2, top, children, leaves, saved in zip(
            *(columns[c] for c in ("depth", "key1", "key2", "parent1", "parent2", "top", *TOTALS)), strict=True
        ):
            for *_, more_leaves, more_saved in queue.pop_matching((-depth, key1, key2)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if not top:
                queue.push((1 - depth, parent1, parent2, leaves, saved))
        for name, values in zip(TOTALS, zip(*totals, strict=True), strict=True):
            columns[name] = values
        yield pa.RecordBatch.from_pydict(columns, schema=batch.schema)


def _add_subtrees(nodes: DataFrame, partition_by: list) -> DataFrame:
    order = [F.desc("depth"), "key1", "key2"]
    return nodes.select(*(c.split()[0] for c in NODE.split(", "))).repartition(*partition_by).sortWithinPartitions(*order).mapInArrow(_pass_up, NODE)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over texts that come in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for key1, key2, text in zip(*(batch.column(c).to_pylist() for c in ("key1", "key2", "text")), strict=True):
            if node == (key1, key2):
                digest.update(b",")
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (key1, key2), hashlib.sha256()
            digest.update(text.encode())
        yield _digests(out)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["key1", "key2", "ends_sha256"])


def conversation_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie of all conversations, one for each distinct sequence of first turns.

    ``conversations`` has conv_id, turn, role and text (see ``number_turns`` for order and nulls; other columns are ignored, and a
    repeated row is a turn of its own). ``ids`` may name conversations without turns (conv_id); they belong to the root. No
    conversations give no nodes.

    Returns conv_id (smallest member), depth, parent_conv_id (the parent's conv_id; root: null), n_convs (conversations that begin
    like this), n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that need no second copy
    if each node is kept once, over the subtree) and ends_sha256, a digest of the comma-joined ids that end here.

    Totals pass from children to parents by time-forward processing: nodes are sorted deepest first, and each one puts its
    totals in a priority queue, from which its parent takes them. This happens in shards of whole subtrees, then among the nodes
    above the shards' roots, of which each level has at most one for every ``SHARD_TURNS`` turns.
    """
    members = _memberships(conversations, ids)
    node = ["depth", "key1", "key2"]
    nodes = cut_lineage(
        members.groupBy(*node).agg(
            F.min("parent1").alias("parent1"),
            F.min("parent2").alias("parent2"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            ((F.count("*") - 1) * F.min("words")).alias("saved_tokens"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        )
    ).withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")})

    # A shard's root is the first node on the way down whose subtree is small enough.
    small = nodes.where(F.col("weight") <= SHARD_TURNS)
    roots = members.join(small.select(*node), node).groupBy("conv_id").agg(F.min(F.struct(*node)).alias("root"))
    in_shards = small.join(roots, "conv_id").withColumn("top", F.col("depth") == F.col("root.depth"))
    shards = cut_lineage(_add_subtrees(in_shards.withColumns({"root1": F.col("root.key1"), "root2": F.col("root.key2")}), ["root1", "root2"]))

    sent = shards.where("top AND parent1 IS NOT NULL").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2"), (F.col("depth") - 1).alias("depth"))
    sent = sent.agg(F.count("*").alias("sent_children"), F.sum("n_leaves").alias("sent_leaves"), F.sum("saved_tokens").alias("sent_tokens"))
    above = nodes.where(F.col("weight") > SHARD_TURNS).join(sent, node, "left").withColumn("top", F.col("parent1").isNull())
    above = above.withColumns({total: F.col(total) + F.coalesce(more, F.lit(0)) for total, more in zip(TOTALS, ("sent_children", "sent_leaves", "sent_tokens"), strict=True)})
    done = shards.union(_add_subtrees(above, [1]))

    chunk = F.col("conv_id") - F.pmod("conv_id", F.lit(CHUNK_IDS))
    ids_text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = members.where("depth = length").groupBy("key1", "key2", chunk.alias("chunk")).agg(ids_text.alias("text"))
    ends = ends.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "chunk").mapInArrow(_hash_ids, "key1 long, key2 long, ends_sha256 string")
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        done.join(parents, ["parent1", "parent2"], "left")
        .join(ends, ["key1", "key2"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )
