"""Hard negatives for training embedding models: unlike rows that score nearly as high as like ones.

For an anchor, its positives are the best-scoring other rows of its label. Its hard negatives for a
positive are the best rows of other labels whose score lies in a window just below the positive's.
Scores are inner products of the quantized vectors, exact integers.

Rows are found through an inverted multi-index. Each half of the vectors has a codebook, and a pair
of codes is a cell. A half's codes bound the half scores of their rows: the product with the code's
centre plus the anchor's length times the code's radius. From the codes in order of these bounds, a heap
visits the cells by the sum of both (multi-sequence search) and stops once no further cell can hold a row that
the windows still want. What they want at least is certified by a sample of rows: if it holds
enough rows of a window, no lower score matters. So results are exact; bounds and sample save work only.

Spark does the visits. Every anchor is sent to the cells it visits, and meets their rows there in blocks of
``PART_ROWS``, into which large cells are dealt by id, so that a vector shared by a third of all rows
spreads over tasks too. Codebooks are fitted on ``SAMPLE_VALUES`` components at most, some thousand rows.

Rows with a NULL id, label or vector, or a component that is NULL or not finite, take no part. Shorter
vectors are filled up with zeros. Components beyond ±2**20 after scaling are cut off there. Of anchors
with one id, the first by label and vector counts; other rows that share an id all count. Other columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.session import checkpoint_root

SAMPLE_VALUES = 1 << 19
PART_ROWS = 1 << 14
BLOCK = 256
LIMIT = 1 << 20
HIGHEST = 1 << 62

WINDOWS = "array<struct<tag: long, low: long, high: long>>"
CELL_ROWS = "cell int, part int, query boolean, id long, label long, vector binary, reach double, reach2 double"
VISITS = f"cell int, part int, query boolean, id long, label long, vector binary, windows {WINDOWS}"
WINDOW_TYPE = pa.list_(pa.struct([("tag", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))


def quantize(vectors: pa.Array, width: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` as a matrix of ``width`` columns, and which of the vectors are whole."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten()
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[row, np.arange(len(values)) - starts[row]] = values
    whole = np.isfinite(matrix).all(axis=1)
    matrix[~whole] = 0
    return np.clip(np.floor(matrix * scale), -LIMIT, LIMIT).astype("<i4"), whole


def unpack(vectors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), width).astype(np.float64)


def scores_of(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; in single precision where every sum stays below 2**24 and so exact."""
    longest = np.sqrt((anchors ** 2).sum(1).max(initial=0) * (rows ** 2).sum(1).max(initial=0))
    kind = np.float32 if longest < 1 << 24 else np.float64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


@dataclass
class Codebook:
    """Centres of the codes of one half, and the greatest distance of a row from each."""

    columns: slice
    centres: np.ndarray
    radii: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, columns: slice, codes: int, rounds: int = 10) -> Codebook:
        """k-means from the rows of the sample's first distinct halves."""
        half = sample[:, columns]
        book = cls(columns, np.unique(half[:4 * codes], axis=0)[:codes].astype(np.float64))
        for _ in range(rounds):
            code, _ = book.encode(sample)
            for c in np.unique(code):
                book.centres[c] = half[code == c].mean(axis=0)
        return book

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each row's half, and its distance."""
        half = rows[:, self.columns].astype(np.float64)
        squares = (half ** 2).sum(1)[:, None] - 2 * half @ self.centres.T + (self.centres ** 2).sum(1)
        code = squares.argmin(axis=1)
        return code, np.sqrt(((half - self.centres[code]) ** 2).sum(1))

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """The most that a row of each code can add to the anchors' scores."""
        half = anchors[:, self.columns]
        return half @ self.centres.T + np.sqrt((half ** 2).sum(1))[:, None] * self.radii


def visit_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of codes by falling sum of their bounds: (sum, first code, second code)."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def best_in_windows(scores: np.ndarray, ids: np.ndarray, windows: list[dict], count: int) -> Iterator[tuple[int, int, int]]:
    """The first ``count`` rows of each window by falling score, then id: (tag, id, score)."""
    near = np.flatnonzero(scores >= min(w["low"] for w in windows))
    near = near[np.lexsort((ids[near], -scores[near]))]
    falling = -scores[near]
    for w in windows:
        start = np.searchsorted(falling, -w["high"], "left")
        stop = min(start + count, np.searchsorted(falling, -w["low"], "right"))
        for at in near[start:stop]:
            yield w["tag"], int(ids[at]), int(scores[at])


def read_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                       F.col("embedding").cast("array<double>").alias("vector")).dropna()


class MultiIndex:
    """Cells of the usable rows of ``rows`` (vec_id, label, embedding), ready for searches."""

    def __init__(self, rows: DataFrame, scale: float = 256, codes: int = 8):
        self.rows = read_vectors(rows)
        self.scale = scale
        self.width = max(2, self.rows.agg(F.max(F.size("vector"))).first()[0] or 0)
        sample = self.rows.orderBy(F.xxhash64("id"), "id").limit(max(1, SAMPLE_VALUES // self.width)).toArrow()
        vectors, whole = quantize(sample["vector"].combine_chunks(), self.width, scale)
        self.sample = vectors[whole].astype(np.float64)
        self.sample_ids, self.sample_labels = (sample[c].to_numpy()[whole] for c in ("id", "label"))
        self.parts = np.zeros((codes, codes), np.int64)
        self.books: list[Codebook] = []
        if not len(self.sample):
            return
        middle = self.width // 2
        self.books = [Codebook.fit(self.sample, half, codes) for half in (slice(0, middle), slice(middle, self.width))]
        cells = self.cells(self.rows).groupBy("cell").agg(F.count("*"), F.max("reach"), F.max("reach2")).collect()
        for book in self.books:
            book.radii = np.zeros(len(book.centres))
        for cell, rows_in, reach, reach2 in cells:
            i, j = divmod(cell, codes)
            self.parts[i, j] = -(-rows_in // PART_ROWS)
            self.books[0].radii[i] = max(self.books[0].radii[i], reach)
            self.books[1].radii[j] = max(self.books[1].radii[j], reach2)

    def cells(self, rows: DataFrame) -> DataFrame:
        """The usable of ``rows``, each with its cell, its part of the cell and its distances from both centres."""
        width, scale, books, parts = self.width, self.scale, self.books, self.parts

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, whole = quantize(batch["vector"], width, scale)
                vectors = vectors[whole]
                ids, labels = (batch[c].to_numpy(zero_copy_only=False)[whole] for c in ("id", "label"))
                if not len(ids):
                    continue
                (i, reach), (j, reach2) = (book.encode(vectors) for book in books)
                mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                part = mixed.astype(np.int64) % np.maximum(parts[i, j], 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((i * len(parts) + j).astype(np.int32)), pa.array(part.astype(np.int32)),
                     pa.array(np.zeros(len(ids), bool)), pa.array(ids), pa.array(labels),
                     pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(reach), pa.array(reach2)],
                    ["cell", "part", "query", "id", "label", "vector", "reach", "reach2"])

        return rows.mapInArrow(encode, CELL_ROWS)

    def _visits(self, queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        """``queries`` (id, label, vector, windows), each sent to every part of every cell it visits."""
        width, sample, sample_ids, sample_labels = self.width, self.sample, self.sample_ids, self.sample_labels
        books, parts = self.books, self.parts

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
                anchors = unpack(batch["vector"], width)
                known = scores_of(anchors, sample)
                first, second = (book.bounds(anchors) for book in books)
                cells, at_parts, rows, windows = [], [], [], []
                for n, (name, label, wanted) in enumerate(zip(*(batch[c].to_pylist() for c in ("id", "label", "windows")))):
                    usable = known[n][((sample_labels == label) == same_label) & (sample_ids != name)]
                    for w in wanted:
                        held = usable[(usable >= w["low"]) & (usable <= w["high"])]
                        if len(held) >= count:
                            w["low"] = int(np.partition(held, -count)[-count])
                    least = min(w["low"] for w in wanted)
                    for bound, i, j in visit_order(first[n], second[n]):
                        if bound + 1 < least:  # 1 covers the rounding of the bounds
                            break
                        for part in range(parts[i, j]):
                            cells.append(i * len(parts) + j)
                            at_parts.append(part)
                            rows.append(n)
                            windows.append(wanted)
                held = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells, pa.int32()), pa.array(at_parts, pa.int32()), pa.array(np.ones(len(rows), bool)),
                     held["id"], held["label"], held["vector"], pa.array(windows, WINDOW_TYPE)],
                    ["cell", "part", "query", "id", "label", "vector", "windows"])

        return queries.mapInArrow(visit, VISITS)

    def search(self, queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The first ``count`` other rows in each window of ``queries``: (id, tag, rank, other, score).

        ``same_label`` asks for rows of the query's label, else for rows of other labels.
        """
        width = self.width

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place, rows = None, []
            for batch in batches:
                keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "query")])
                edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
                for start, stop in zip(edges, edges[1:]):
                    if start == stop:
                        continue
                    piece, here = batch.slice(start, stop - start), tuple(keys[:2, start])
                    if here != place:
                        place, rows = here, []
                    ids, labels = (piece[c].to_numpy() for c in ("id", "label"))
                    if not keys[2, start]:
                        rows.append((ids, labels, unpack(piece["vector"], width)))
                        continue
                    if len(rows) > 1:
                        rows = [tuple(np.concatenate(c) for c in zip(*rows))]
                    if not rows:
                        continue
                    found = []
                    for at in range(0, len(ids), BLOCK):
                        block = piece.slice(at, BLOCK)
                        scores = scores_of(unpack(block["vector"], width), rows[0][2])
                        for n, wanted in enumerate(block["windows"].to_pylist()):
                            usable = ((rows[0][1] == labels[at + n]) == same_label) & (rows[0][0] != ids[at + n])
                            found += [(ids[at + n], *best) for best in
                                      best_in_windows(scores[n][usable], rows[0][0][usable], wanted, count)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                         ["id", "tag", "other", "score"])

        stored = self.cells(self.rows).select("cell", "part", "query", "id", "label", "vector", F.lit(None).cast(WINDOWS).alias("windows"))
        met = (stored.unionByName(self._visits(queries, same_label, count)).repartition("cell", "part")
               .sortWithinPartitions("cell", "part", "query").mapInArrow(meet, "id long, tag long, other long, score long"))
        order = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "other")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100), scale: float = 256, codes: int = 8) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of up to ``positives`` positives of every anchor.

    ``rows`` hold vec_id, label and embedding; ``is_anchor`` is a condition on these. A negative's score lies
    within ``window`` per cent of the positive's, both ends included. Equal scores are ordered by vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    index = MultiIndex(rows, scale, codes)
    if not len(index.sample):
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = index.cells(read_vectors(rows.where(is_anchor))).groupBy("id").agg(first).select("id", "first.label", "first.vector")

    def between(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(tag.cast("long").alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(between(F.lit(0), F.lit(-HIGHEST), F.lit(HIGHEST)))
    checkpoint_root(rows.sparkSession)
    like = index.search(anchors.withColumn("windows", everything), True, positives).select(
        "id", F.col("rank").cast("long").alias("tag"), F.col("other").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    low, high = (F.expr(f"{sign}((({sign}{percent} * positive_score) - pmod({sign}{percent} * positive_score, 100)) div 100)")
                 for sign, percent in (("-", window[0]), ("", window[1])))
    windows = like.select("id", between(F.col("tag"), low, high).alias("w")).where("w.low <= w.high")
    wanted = windows.groupBy("id").agg(F.collect_list("w").alias("windows"))
    unlike = index.search(anchors.join(wanted, "id"), False, negatives)
    return unlike.join(like, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
