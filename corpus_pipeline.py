"""From raw documents to token ids: the stages that prepare a training corpus.

Toxic documents go, repeated lines are cut, one document of each near-duplicate
group stays, documents holding benchmark items go, and the rest is encoded.
Every stage but the last returns the columns of ``documents``.

``run`` writes each stage's result below ``spark.checkpoint.dir`` and reads it
again for the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickscope.llm import bpe, contamination, lines, simhash, toxicity
from tickscope.llm._tables import read
from tickscope.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from every labelled document of the tables, whichever of them ``docs`` holds."""
    labelled = toxicity.labelled_sample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train_model(labelled))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.read_ranks(bpe.default_rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the table ``documents``."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
