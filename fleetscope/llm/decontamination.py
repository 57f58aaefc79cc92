"""Benchmark decontamination: documents that hold a passage close to a benchmark item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.simhash import bits, fingerprints, normalised
from fleetscope.session import cut_lineage
from fleetscope.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints within so many bits of each other are compared: with one block more than that, one is equal.
RADIUS = 12
BLOCKS = tuple((5 * i, min(5, 64 - 5 * i)) for i in range(RADIUS + 1))


def _with_shingles(rows: DataFrame) -> DataFrame:
    """Add ``words`` (normalised, hashed) and ``shingles``, the hash of every five words in a row."""
    spaces = F.translate(F.lower("text"), "\n\t\r\f\v", "     ")
    words = F.transform(F.filter(F.transform(F.split(spaces, " "), normalised), lambda w: w != ""), lambda w: F.xxhash64(w))
    grams = lambda ws: F.transform(F.sequence(F.lit(0), F.size(ws) - SHINGLE), lambda i: F.xxhash64(*(F.get(ws, i + j) for j in range(SHINGLE))))
    # The words are bound as an element of an array: named as a column, they could be worked out again for every shingle.
    shingles = F.transform(F.array(words), lambda ws: F.when(F.size(ws) >= SHINGLE, grams(ws)))
    return rows.withColumn("words", words).withColumn("shingles", F.get(shingles, F.lit(0)))


def _near_fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of windows and items whose fingerprints differ in at most ``RADIUS`` bits."""
    block = F.posexplode(F.array(*(bits(*b) for b in BLOCKS))).alias("block", "value")
    of_windows = windows.select("doc_id", "start", "size", "simhash", block)
    of_items = items.select("item_id", "size", F.col("simhash").alias("item_simhash"), block)
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= RADIUS
    return of_windows.join(of_items, ["size", "block", "value"]).where(near).select("doc_id", "start", "size", "item_id").distinct()


def _windows_to_compare(found: DataFrame, similarity: float) -> DataFrame:
    """All windows that share enough of an item's shingles to be that similar: doc_id, item_id, size, start.

    ``found`` has a row for each place of a document with a shingle of an item. The weight that a window shares changes only
    where one of them enters or leaves it. Windows may begin before the text (``start`` is negative then) or end after it.
    """
    passage = ["doc_id", "item_id", "size", "total"]
    places = found.groupBy(*passage, "at").agg(F.first("weight").alias("weight"))
    change = lambda start, weight: F.struct(start.alias("start"), weight.alias("weight"))
    enters, leaves = change(F.col("at") - F.col("size") + SHINGLE, F.col("weight")), change(F.col("at") + 1, -F.col("weight"))
    changes = places.select(*passage, F.explode(F.array(enters, leaves)).alias("c")).groupBy(*passage, "c.start").agg(F.sum("c.weight").alias("weight"))
    by_start = Window.partitionBy(*passage).orderBy("start")
    shared = changes.select(*passage, "start", F.sum("weight").over(by_start).alias("shared"), F.lead("start").over(by_start).alias("next"))
    enough = shared.where((F.col("shared") >= similarity * F.col("total") - 1e-6) & F.col("next").isNotNull())
    return enough.select("doc_id", "item_id", "size", F.explode(F.sequence("start", F.col("next") - 1)).alias("start"))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of documents that resemble a benchmark item: doc_id, item_id, start, size (in words), similarity.

    A passage is a window as long as the item, or what the text holds of it: at its ends, a window may begin before the text or
    end after it, as in a text that breaks off within an item. Its similarity is the weight of the five-word shingles in both over that
    of the shingles in either; a shingle of several items weighs less, by their number. Every window that shares enough
    weight is looked at. Fingerprints match windows with all items of that length; as they can miss some of the less
    similar ones, windows are also compared with the item whose shingles they share.

    Words are in lower case, without punctuation at their ends. Items and documents of fewer than five words, null
    texts and null ids match nothing. Items with equal texts are each reported; repeated rows count once.
    """
    items = _with_shingles(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL").distinct())
    items = cut_lineage(items.where("shingles IS NOT NULL").select("item_id", "words", "shingles", F.size("words").alias("size")))
    item_shingles = items.select("item_id", "size", F.posexplode("shingles").alias("item_at", "shingle"))
    weights = item_shingles.groupBy("shingle").agg((1 / F.count_distinct("item_id")).alias("weight"))
    weighted = item_shingles.select("item_id", "shingle").distinct().join(weights, "shingle").groupBy("item_id")
    weighted = cut_lineage(weighted.agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted"), F.sum("weight").alias("total")))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    # Weights join what is found: with them, the items would look too large to be sent to the documents.
    found = cut_lineage(_with_shingles(texts).select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle")).join(item_shingles, "shingle"))
    found = found.join(weights, "shingle").join(weighted.select("item_id", "total"), "item_id")
    compared = cut_lineage(_windows_to_compare(found, similarity))
    wanted = compared.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("windows"))

    windows = _with_shingles(texts.join(wanted, "doc_id")).select("doc_id", "words", "shingles", F.explode("windows").alias("w"))
    first, end = F.greatest("w.start", F.lit(0)), F.least(F.col("w.start") + F.col("w.size"), F.size("words"))
    within = lambda column, less: F.slice(column, first + 1, end - first - less)
    windows = windows.select("doc_id", "w.start", "w.size", within("words", 0).alias("words"), F.array_distinct(within("shingles", SHINGLE - 1)).alias("shingles"))
    windows = cut_lineage(windows.dropDuplicates(["doc_id", "start", "size"]))

    simhash = lambda rows, keys: fingerprints(rows.select(*keys, F.posexplode("words").alias("at", "word")), keys)
    pairs = _near_fingerprints(simhash(windows, ["doc_id", "start", "size"]), simhash(items, ["item_id", "size"]))
    pairs = pairs.union(compared.select("doc_id", "start", "size", "item_id")).distinct()
    both = pairs.join(windows, ["doc_id", "start", "size"]).join(weighted, "item_id")
    weigh = lambda entries: F.aggregate(entries, F.lit(0.0), lambda total, s: total + s["weight"])
    shared = F.filter("weighted", lambda s: F.array_contains("shingles", s["shingle"]))
    others = F.size("shingles") - F.size(shared)
    score: Column = weigh(shared) / (weigh(F.col("weighted")) + others)
    passages = both.select("doc_id", "item_id", F.greatest("start", F.lit(0)).alias("start"), F.size("words").alias("size"), score.alias("similarity"))
    # In a text shorter than the item, several windows hold the same words.
    return passages.where(F.col("similarity") >= similarity).dropDuplicates(["doc_id", "item_id", "start", "size"])


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any passage of the benchmark; rows without an id stay."""
    found = contaminated_passages(docs, benchmark).select(F.col("doc_id").alias("contaminated")).distinct()
    return docs.join(found, docs["doc_id"] == found["contaminated"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the documents that resembles a benchmark item."""
    return contaminated_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
