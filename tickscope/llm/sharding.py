"""A uniform random shuffle into shards of exact sizes.

How many rows each block of the input sends to each shard is drawn first, as a
matrix with given row and column sums (a multivariate hypergeometric draw). The
rows of a block are then permuted and dealt by its line of the matrix, exchanged,
and permuted again within their shard. Every arrangement is equally likely, and
shard sizes differ by one row at most.

Blocks and permutations come from hashes of the row's id and content, so a task
that runs again deals the same. Only the matrix passes through the driver. It has
one line per block, ``MAX_BLOCKS`` at most: beyond that, blocks grow with the rows
and are sorted in their tasks. Rows with a NULL id or text take part like any other;
equal rows are interchangeable. Input columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickscope.llm._tables import read
from tickscope.session import checkpoint_root

N_SHARDS = 40
BLOCK_ROWS = 20_000
MAX_BLOCKS = 5_000
SEED = 42


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Number of good ones among ``drawn`` of ``good + bad``, by inversion around the mode, for any population size."""
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = int(40 * np.sqrt(drawn * (good / total) * (bad / total)) + 40)
    ks = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=float)
    steps = np.log((good - ks[:-1]) * (drawn - ks[:-1]) / ((ks[1:]) * (bad - drawn + ks[1:])))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(ks[np.searchsorted(weights, rng.random() * weights[-1], side="right")])


def communication_matrix(block_rows: list[int], n_shards: int, seed: int = SEED) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(block_rows)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = []
    for rows in block_rows:
        left, rest, line = rows, sum(room), []
        for s in range(n_shards):
            rest -= room[s]
            sent = hypergeometric(rng, room[s], rest, left)
            left -= sent
            room[s] -= sent
            line.append(sent)
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, key: list[str], n_shards: int = N_SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``key`` names the columns that tell rows apart.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n_blocks = min(MAX_BLOCKS, max(1, -(-rows.count() // BLOCK_ROWS)))
    draw = lambda purpose: F.xxhash64(F.lit(seed), F.lit(purpose), *key)
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"), F.pmod(draw("block"), F.lit(n_blocks)).alias("block"),
                         draw("deal").alias("deal"), draw("slot").alias("order"))
    sizes = {r["block"]: r["count"] for r in placed.groupBy("block").count().collect()}
    blocks = sorted(sizes)
    ends = [(b, np.cumsum(line).tolist()) for b, line in
            zip(blocks, communication_matrix([sizes[b] for b in blocks], n_shards, seed))]
    deals = spark.createDataFrame(ends, "block bigint, ends array<bigint>")
    rank = F.row_number().over(W.partitionBy("block").orderBy("deal", "order"))
    dealt = (placed.withColumn("rank", rank).join(deals, "block")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
             .withColumn("part", F.pmod(F.shiftright("order", 20), F.lit(max(1, n_blocks // n_shards))))
             .select("row", "shard", "part", "order", "deal").checkpoint())
    before = (dealt.groupBy("shard", "part").count()
              .select("shard", "part", (F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before")))
    local = F.row_number().over(W.partitionBy("shard", "part").orderBy("order", "deal")) - 1
    return (dealt.withColumn("local", local).join(before, ["shard", "part"])
            .select("row.*", "shard", (F.col("before") + F.col("local")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts."""
    documents = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(documents, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
