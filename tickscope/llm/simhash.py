"""SimHash near-duplicates found by multi-index hashing.

A text's fingerprint is a 64-bit majority vote over its word shingles. Texts
whose fingerprints differ in at most three bits are linked, and linked texts
form groups. Two fingerprints with three differing bits have at most one of
them in the upper or in the lower half, so each half is a table key: every
fingerprint looks up its halves and all values one bit away from them, and the
matches are verified on all 64 bits.

Only distinct fingerprints are compared, so copies cost nothing. NULL, empty
and blank texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm._tables import per_text, read
from tickscope.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
HALF = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all ``words``-word shingles, as a signed 64-bit integer."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, column: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the signed 64-bit fingerprint of ``text`` in ``column``."""
    return documents.withColumn(column, per_text(lambda text: fingerprint(text, words), "bigint"))


def linked_fingerprints(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``f`` that differ in at most ``max_bits`` (3 at most) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("halves one bit apart find pairs of up to 3 bits only")
    low = F.col("f").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("f", HALF)
    table = values.select(F.col("f").alias("b"), F.explode(F.array(
        F.struct(F.lit(0).alias("half"), low.alias("key")), F.struct(F.lit(1).alias("half"), high.alias("key")))).alias("k"))
    ball = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i).cast("bigint") for i in range(HALF)])
    probes = (values.select(F.col("f").alias("a"), low.alias("low"), high.alias("high"), F.explode(ball).alias("flip"))
              .select("a", F.explode(F.array(
                  F.struct(F.lit(0).alias("half"), F.col("low").bitwiseXOR(F.col("flip")).alias("key")),
                  F.struct(F.lit(1).alias("half"), F.col("high").bitwiseXOR(F.col("flip")).alias("key")))).alias("k")))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (probes.select("a", "k.half", "k.key").join(table.select("b", "k.half", "k.key"), ["half", "key"])
            .where(near).select("a", "b"))


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``f`` and ``component_id`` (smallest ``doc_id`` reachable) from rows of ``doc_id`` and ``f``."""
    first = prints.groupBy("f").agg(F.min("doc_id").alias("first"))
    edges = linked_fingerprints(first.select("f"), max_bits)
    groups = components(edges).select(F.col("node").alias("f"), "component")
    labelled = first.join(groups, "f", "left").withColumn("component", F.coalesce("component", "f"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return labelled.join(smallest, "component").select("f", "component_id")


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row."""
    prints = _fingerprints(documents, words)
    return (prints.join(group_fingerprints(prints, max_bits), "f")
            .select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"))


def _fingerprints(documents: DataFrame, words: int) -> DataFrame:
    from tickscope.session import checkpoint_root

    checkpoint_root(documents.sparkSession)
    return with_fingerprint(documents.select("doc_id", "text"), "f", words).select("doc_id", "f").checkpoint()


def keep_one_per_group(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is the smallest of its group, columns unchanged.

    Rows that share a ``doc_id`` are one document and stay or go together. Rows without a
    ``doc_id`` cannot be told apart and stay.
    """
    prints = _fingerprints(documents, words)
    groups = group_fingerprints(prints.where("doc_id IS NOT NULL"), max_bits)
    dropped = prints.join(groups, "f").where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
