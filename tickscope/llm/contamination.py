"""Benchmark passages in training documents, edited copies included.

Three words of a benchmark item that are rare in the corpus are a seed. They stand
side by side or with one word left out before the last (``SHAPES``), in the item as in
the document, so a copy keeps seeds even if every third word was changed, added or
dropped. Where a document holds a seed, the passage around it is aligned with the
item by Smith-Waterman local alignment, so edits only lower the score. The score is the alignment's share of a perfect one; from
``MIN_SCORE`` on, the document counts as contaminated.

Rarity is measured on the corpus itself: a sequence is no seed if more
documents hold it than hold three quarters of its item's other sequences, so an
item that leaked into many documents keeps its seeds and everyday phrases are
left out.

Case and ASCII punctuation do not matter. NULL and empty texts match nothing,
nor do items of fewer than three words. Items are held in memory in
blocks of at most ``BLOCK_ITEMS``; larger benchmarks take several passes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickscope.llm._tables import map_batches, per_text, read

SHAPES = ((0, 1, 2), (0, 1, 3))
MIN_SCORE = 0.5
COMMON_DOCUMENTS = 10
BLOCK_ITEMS = 5000
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_TO_SPACE).split()


def _sequences(words: list[bytes], shape: tuple[int, ...]) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in shape))


def _placed(words: list[bytes]) -> list[tuple[int, tuple[bytes, ...]]]:
    """Every possible seed with the place of its first word."""
    return [placed for shape in SHAPES for placed in enumerate(_sequences(words, shape))]


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word-id arrays: 1 for a match, -0.5 for a change, a gap or an extra word."""
    at = 0.5 * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = np.maximum(row - 0.5, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1.0, -0.5))
        row = np.maximum.accumulate(step + at) - at
        best = max(best, row.max())
    return float(best)


class PassageFinder:
    """Finds the items of one benchmark block in a text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, words) for item_id, text in items if len(words := _words(text)) >= 3]
        self.seeds: dict[tuple[bytes, ...], list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            for offset, seed in _placed(words):
                self.seeds[seed].append((k, offset))

    def held_by(self, text: str | None) -> set[tuple[bytes, ...]]:
        words = _words(text)
        return {seed for shape in SHAPES for seed in _sequences(words, shape) if seed in self.seeds}

    def keep_rare(self, documents_with: dict[tuple[bytes, ...], int]) -> None:
        """Drop each item's sequences that are common in the corpus."""
        seeds = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            placed = _placed(words)
            counts = [documents_with.get(seed, 0) for _, seed in placed]
            limit = max(COMMON_DOCUMENTS, float(np.quantile(counts, 0.75)))
            for (offset, seed), n in zip(placed, counts):
                if n <= limit:
                    seeds[seed].append((k, offset))
        self.seeds = seeds

    def find(self, text: str | None, min_score: float = MIN_SCORE) -> list[tuple[int, float]]:
        """Ids of the items in ``text`` with their alignment scores, best passage each."""
        words = _words(text)
        starts = defaultdict(set)
        for shape in SHAPES:
            for at, seed in enumerate(_sequences(words, shape)):
                if seed in self.seeds:
                    for k, offset in self.seeds[seed]:
                        starts[k].add(at - offset)
        found = []
        for k, places in sorted(starts.items()):
            item_id, item = self.items[k]
            slack, known, best, end = len(item) // 2 + 1, set(item), 0.0, -1
            ids = {word: i for i, word in enumerate(item)}
            item_ids = np.array([ids[w] for w in item])
            for start in sorted(places):
                if start + len(item) <= end - slack // 2:
                    continue
                end = start + len(item) + slack
                passage = words[max(0, start - slack):end]
                if sum(w in known for w in passage) >= min_score * len(item):
                    best = max(best, alignment_score(item_ids, np.array([ids.get(w, -1) for w in passage])))
            if best >= min_score * len(item):
                found.append((item_id, best / len(item)))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    n_blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(n_blocks):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        yield [(r[0], r[1]) for r in items.where(part).collect()]


def passage_finders(documents: DataFrame, benchmark: DataFrame) -> list[PassageFinder]:
    """One finder per block of items, with seeds chosen by a count over all documents."""
    finders = []
    for items in _blocks(benchmark):
        finder = PassageFinder(items)
        order = list(finder.seeds)

        def count(batch: pa.RecordBatch, finder=finder, order=order) -> pa.RecordBatch:
            held = Counter(s for text in batch.column(0).to_pylist() for s in finder.held_by(text))
            number = {seed: i for i, seed in enumerate(order)} if held else {}
            return pa.record_batch([pa.array([number[s] for s in held], pa.int64()),
                                    pa.array(list(held.values()), pa.int64())], ["seed", "n"])

        counts = map_batches(documents.select("text"), count, "seed bigint, n bigint", rows=2048)
        finder.keep_rare({order[r[0]]: r[1] for r in counts.groupBy("seed").agg(F.sum("n")).collect()})
        finders.append(finder)
    return finders


def contaminated(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` of every benchmark item found in a document."""
    kinds = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double"
    item_kind = to_arrow_type(benchmark.schema["item_id"].dataType)

    def matches(finder: PassageFinder) -> DataFrame:
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [(i, *hit) for i, text in enumerate(batch.column(1).to_pylist()) for hit in finder.find(text, min_score)]
            rows, items, scores = zip(*found) if found else ((), (), ())
            return pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, item_kind),
                                    pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"])

        return map_batches(documents.select("doc_id", "text"), step, schema)

    parts = [matches(finder) for finder in passage_finders(documents, benchmark)]
    return reduce(DataFrame.unionAll, parts) if parts else documents.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, columns unchanged."""
    for finder in passage_finders(documents, benchmark):
        documents = documents.where(per_text(lambda text, finder=finder: not finder.find(text, min_score), "boolean"))
    return documents


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
