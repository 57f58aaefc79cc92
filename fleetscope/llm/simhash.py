"""SimHash fingerprints of word sequences with built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUNCTUATION = ".,;:!?\"'()[]\t\r\f"


def normalised(word: str | Column) -> Column:
    """A word without punctuation at its ends, from text in lower case."""
    return F.btrim(word, F.lit(PUNCTUATION))


def bits(start: int, size: int, column: str = "simhash") -> Column:
    return F.shiftrightunsigned(column, start).bitwiseAND(F.lit((1 << size) - 1))


def fingerprints(words: DataFrame, keys: list[str], lane: int = 16) -> DataFrame:
    """For each combination of ``keys``: n_words, key (a hash of the words in order) and simhash.

    ``words`` has a row for each word, with its place ``at``. Every word votes on 64 bits. The votes are
    counted ``64 / lane`` to a number, in lanes of ``lane`` bits, so up to 2**(lane - 1) - 1 words fit.
    """
    ones = sum(1 << shift for shift in range(0, 64, lane))
    words = words.withColumn("h", F.xxhash64("word"))
    votes = [F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(ones))).alias(f"votes{j}") for j in range(lane)]
    counted = words.groupBy(*keys).agg(F.count("*").alias("n_words"), F.bit_xor(F.xxhash64("word", "at")).alias("key"), *votes)

    def bit(i: int) -> Column:
        count = F.shiftrightunsigned(f"votes{i % lane}", i - i % lane).bitwiseAND(F.lit((1 << lane) - 1))
        return F.when(2 * count > F.col("n_words"), F.lit((1 << i) - (1 << 64 if i == 63 else 0))).otherwise(F.lit(0)).cast("long")

    return counted.select(*keys, "n_words", "key", reduce(lambda x, y: x.bitwiseOR(y), map(bit, range(64))).alias("simhash"))
