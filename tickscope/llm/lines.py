"""Removal of repeated and nearly repeated lines across a corpus, in DataFrame functions only.

A line goes if an earlier line (by ``doc_id``, then position) is the same or a few
character edits away: one edit for every ``chars_per_edit`` characters of the shorter
line, ``max_edits`` at most. So short lines, in which an edit changes what they say
("May 3", "May 9"), only go if they are exactly the same. Exact repeats are folded by hash. For
the others, a line is split into ``max_edits + 1`` segments: two lines within
the threshold share at least one segment unchanged, at nearly the same place.
Each line therefore offers its own segments and looks up the substrings of
itself that can be a segment of a line of its length or up to ``max_edits``
shorter. Lines that meet are verified by a banded edit distance.

Lines are judged on the input, not on what is left of it. Exact repeats go
whatever their length. Blank lines stay, as they part paragraphs.
NULL and empty texts come back unchanged. Rows that repeat both ``doc_id`` and
``text`` are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickscope.llm._tables import read
from tickscope.session import checkpoint_root

MAX_EDITS = 2
CHARS_PER_EDIT = 20
FREQUENT = 10_000


def _segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """``id``, ``key`` and ``own``: each line's segments and the substrings that may be a shorter line's segment.

    A key holds the segment's number, the length of the line it belongs to and its text. The shifts
    follow from the edits that can lie before and behind a matching segment. They are exploded from a
    constant, which keeps the generated code small enough for the JVM to compile.
    """
    count = max_edits + 1
    places = [F.struct(F.lit(i).alias("i"), F.lit(shorter).alias("shorter"), F.lit(shift).alias("shift"),
                       F.lit(shorter == 0 and shift == 0).alias("own"))
              for shorter in range(count) for i in range(count)
              for shift in range(max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i)) + 1)]
    length = F.col("size") - F.col("shorter")
    small = F.floor(length / count).cast("int")
    longer_before = F.col("i") - count + length % count
    start = F.col("i") * small + F.greatest(F.lit(0), longer_before) + F.col("shift")
    size = small + F.when(longer_before >= 0, 1).otherwise(0)
    return (lines.select("id", "line", F.length("line").alias("size"), F.explode(F.array(*places)).alias("at"))
            .select("id", "line", "size", "at.*")
            .select("id", F.xxhash64("i", length, F.substring("line", start + 1, size)).alias("key"), "own"))


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, copy, pos, line`` of every line that is not blank; ``copy`` is a hash of the whole text."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def _meeting_lines(lines: DataFrame, copied: DataFrame, max_edits: int) -> DataFrame:
    """``id`` and ``key`` of the lines that share a segment with another line.

    Every key is shuffled once. A line that makes up over ``1 / FREQUENT`` of the copied lines offers its
    keys at its first place only, so it cannot fill a task. There are fewer than ``FREQUENT`` such lines.
    """
    total = copied.agg(F.sum("n")).first()[0] or 0
    frequent = copied.where(F.col("n") > total / FREQUENT).select("id", F.col("first").alias("only"))
    offered = lines.join(F.broadcast(frequent), "id", "left").where("only IS NULL OR place = only")
    keys = _segment_keys(offered, max_edits)
    group = W.partitionBy("key")
    return (keys.withColumns({"low": F.min("id").over(group), "high": F.max("id").over(group), "any_own": F.max("own").over(group)})
            .where("any_own AND low <> high").select("id", "key").distinct())


def repeated_lines(documents: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, max_edits: int = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``copy`` and the positions ``gone`` of the lines that an earlier line repeats."""
    checkpoint_root(documents.sparkSession)
    lines = (_lines(documents).withColumn("id", F.xxhash64("line"))
             .withColumn("place", F.struct("doc_id", "copy", "pos")))
    places = lines.select("id", "place")
    copied = (places.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .where("n > 1").checkpoint())
    divisible = lines.where(F.length("line") >= max(chars_per_edit, max_edits + 1))
    meeting = _meeting_lines(divisible, copied, max_edits).checkpoint()

    met = meeting.select("id").distinct().join(copied, "id", "left")
    once = places.join(met.where("first IS NULL").select("id"), "id")
    wanted = (met.where("first IS NOT NULL").select("id", "first").unionAll(once)
              .select("first.doc_id", "first.copy", F.struct(F.col("first.pos").alias("pos"), "id").alias("at"))
              .groupBy("doc_id", "copy").agg(F.collect_list("at").alias("at")))
    texts = documents.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    found = (_same_document(texts, wanted, "inner")
             .select("doc_id", "copy", F.split("text", "\n", -1).alias("lines"), F.explode("at").alias("at"))
             .select("at.id", F.struct("doc_id", "copy", "at.pos").alias("place"), F.col("lines")[F.col("at.pos")].alias("line")))
    near = found.join(meeting, "id").select("key", "id", "place", "line")
    earlier = near.select(F.col("key").alias("other_key"), F.col("place").alias("other_place"), F.col("line").alias("other"))
    allowed = F.least(F.length("line"), F.length("other")) / chars_per_edit
    edited = near.join(earlier, (F.col("key") == F.col("other_key")) & (F.col("other_place") < F.col("place"))
                       & F.levenshtein("line", "other", max_edits).between(0, allowed), "left_semi").select("id").distinct()

    repeats = copied.join(edited.withColumn("edited", F.lit(True)), "id", "full")
    return (places.join(repeats, "id").where("edited OR place <> first")
            .groupBy("place.doc_id", "place.copy").agg(F.collect_set("place.pos").alias("gone")))


def _same_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` (NULL equals NULL) and ``copy``, keeping the left side's."""
    right = right.withColumnRenamed("doc_id", "right_id").withColumnRenamed("copy", "right_copy")
    same = F.col("doc_id").eqNullSafe(F.col("right_id")) & (F.col("copy") == F.col("right_copy"))
    return left.join(right, same, how).drop("right_id", "right_copy")


def drop_repeated_lines(documents: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, max_edits: int = MAX_EDITS) -> DataFrame:
    """``documents`` with the repeated lines cut out of ``text``; all rows and columns stay."""
    return _without_lines(documents, repeated_lines(documents, chars_per_edit, max_edits)).select(*documents.columns)


def _without_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Adds ``n_removed`` and shortens ``text``. The other columns travel as one, so none can clash."""
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    rows = documents.select("doc_id", F.xxhash64("text").alias("copy"), "text",
                            *([F.struct(*others).alias("row")] if others else []))
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("gone", i))
    return _same_document(rows, repeated, "left").select(
        "doc_id", *[F.col("row")[c].alias(c) for c in others], F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def dedup_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line deduplication and the number of lines removed."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return _without_lines(documents, repeated_lines(documents)).select("doc_id", "n_removed", "text")
