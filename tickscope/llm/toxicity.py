"""Toxicity scores from compression distance.

Two Zstandard dictionaries are trained, one on ordinary and one on toxic
documents. A text is cut into short windows and each window is compressed with
both: toxic phrases are cheap only for the toxic dictionary. The windows'
differences in compressed length give three figures per text, and a logistic
threshold calibrated on labelled documents that trained neither dictionary
turns them into a score between 0 and 1.

Both dictionaries share a body of common ordinary words, so everyday text costs
the same with either. In front of it, the toxic one holds the fragments, short
words and phrases that are far more frequent in toxic documents, the other as many
bytes of further ordinary words or blanks.

NULL and empty texts have no windows and get the score of a text without any
difference. Very long texts are scored whole.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm._tables import map_batches, per_text, read

FRAGMENT = 6
SAMPLE_ROWS = 3000
COMMON_WORDS = 9000
WINDOW_BYTES = 48
STEPS = (2, 3, 4, 5, 6)
FOLDS = 5


def _plain(text: str | None, short: frozenset[bytes] = frozenset()) -> bytes:
    """Lower case, one space between words and around the text.

    The words of ``short`` are repeated up to ``FRAGMENT`` bytes: a match shorter than that saves nothing.
    """
    words = (text or "").lower().encode().split()
    if not short.isdisjoint(words):
        words = [w * (FRAGMENT // len(w)) if w in short else w for w in words]
    return b" " + b" ".join(words) + b" " if words else b""


def _windows(plain: bytes) -> Iterator[bytes]:
    """Runs of whole words of about ``WINDOW_BYTES``, a space at both ends; words far longer than that are cut."""
    start = 0
    while start < len(plain) - 1:
        end = plain.find(b" ", start + WINDOW_BYTES, start + 4 * WINDOW_BYTES)
        if end < 0:
            end = min(start + 4 * WINDOW_BYTES, len(plain)) - 1
        yield plain[start:end + 1]
        start = end


def _fragments(text: bytes) -> set[bytes]:
    return {text[i:i + FRAGMENT] for i in range(len(text) - FRAGMENT + 1)}


@dataclass
class CompressionModel:
    """The two dictionaries and the calibrated threshold. Compressors are built where they are used."""

    ordinary: bytes
    toxic: bytes
    short: frozenset[bytes] = frozenset()
    weights: list[float] = field(default_factory=list)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_pair"}

    def _compressors(self):
        if "_pair" not in self.__dict__:
            params = zstd.ZstdCompressionParameters.from_level(
                5, strategy=zstd.STRATEGY_LAZY2, min_match=FRAGMENT, window_log=18, hash_log=16, chain_log=16,
                write_checksum=False, write_content_size=False, write_dict_id=False)
            pair = []
            for content in (self.ordinary, self.toxic):
                words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(compression_params=params)
                pair.append(zstd.ZstdCompressor(dict_data=words, compression_params=params).compress)
            self._pair = pair
        return self._pair

    def features(self, text: str | None) -> np.ndarray:
        """What the toxic dictionary gains: mean, largest, windows above each step of ``STEPS`` bytes."""
        plain = _plain(text, self.short)
        if not plain:
            return np.append(np.zeros(2 + len(STEPS)), 1.0)
        by_ordinary, by_toxic = self._compressors()
        gains = np.array([len(by_ordinary(w)) - len(by_toxic(w)) for w in _windows(plain)])
        above = np.array([(gains >= step).sum() for step in STEPS])
        return np.concatenate([[np.maximum(gains, 0).mean(), min(gains.max(), 12) / 4], np.log1p(above), [1.0]])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ np.array(self.weights), -30, 30))))


def _short_words(toxic: list[str], ordinary: list[str]) -> frozenset[bytes]:
    """Words of under four bytes that are far more frequent in toxic texts."""
    in_toxic, in_ordinary = (Counter(w for t in texts for w in set(_plain(t).split()) if len(w) < 4) for texts in (toxic, ordinary))
    return frozenset(w for w, n in in_toxic.items() if n >= 3 and _is_marked(n, in_ordinary[w], len(toxic), len(ordinary)))


def _phrases(toxic: list[str], ordinary: list[str], short: frozenset[bytes], known: set[bytes]) -> list[bytes]:
    """Passages of toxic texts in which every pair of neighbouring words is far more frequent there, most frequent first.

    Pairs with a fragment of ``known`` are left out: that fragment marks them already. So are passages that
    recur between the same words only, which are copies of one text.
    """
    def pairs(text: str) -> list[bytes]:
        words = _plain(text, short).split()
        return [a + b" " + b for a, b in zip(words, words[1:])]

    least = max(3, len(toxic) / 100)
    # Most pairs are seen once; counts by hash leave them out before any is held.
    seen = np.zeros(1 << 22, np.int32)
    for text in toxic:
        seen[list({zlib.crc32(p) % len(seen) for p in pairs(text)})] += 1
    in_toxic: Counter[bytes] = Counter()
    for text in toxic:
        in_toxic.update({p for p in pairs(text) if seen[zlib.crc32(p) % len(seen)] >= 3})
    in_ordinary: Counter[bytes] = Counter()
    for text in ordinary:
        in_ordinary.update(in_toxic.keys() & set(pairs(text)))
    marked = {p for p, n in in_toxic.items() if n >= least and _is_marked(n, in_ordinary[p], len(toxic), len(ordinary))
              and not any(known & _fragments(b" " + word + b" ") for word in p.split())}
    around: dict[bytes, set[tuple[bytes, bytes]]] = {}
    for text in toxic:
        words, start = [b"", *_plain(text, short).split(), b""], 0
        for i in range(1, len(words)):
            if words[i - 1] + b" " + words[i] in marked:
                start = start or i - 1
            elif start:
                around.setdefault(b" " + b" ".join(words[start:i]) + b" ", set()).add((words[start - 1], words[i]))
                start = 0
    return sorted((p for p, places in around.items() if len(places) >= least), key=lambda p: (-len(around[p]), p))


def _is_marked(in_toxic: int, in_ordinary: int, n_toxic: int, n_ordinary: int) -> bool:
    return (in_toxic + 0.5) / (n_toxic + 1) >= 20 * (in_ordinary + 0.5) / (n_ordinary + 1)


def _dictionaries(toxic: list[str], ordinary: list[str]) -> CompressionModel:
    """Fragments and words are counted once per document."""
    short = _short_words(toxic, ordinary)
    words = {True: Counter(), False: Counter()}
    frequent = {True: Counter(), False: Counter()}
    candidates: set[bytes] = set()
    for label, texts in ((True, toxic), (False, ordinary)):
        for text in texts:
            plain = _plain(text, short)
            words[label].update(set(plain.split()))
            frequent[label].update(_fragments(plain) if label else candidates & _fragments(plain))
        candidates = {f for f, n in frequent[True].items() if n >= 3}
    marked = {f for f in candidates if _is_marked(frequent[True][f], frequent[False][f], len(toxic), len(ordinary))}
    phrases = _phrases(toxic, ordinary, short, marked)
    pieces = []
    for word, _ in sorted(words[True].items(), key=lambda x: (-x[1], x[0])):
        framed = b" " + word + b" "
        at = [i for i in range(len(framed) - FRAGMENT + 1) if framed[i:i + FRAGMENT] in marked]
        if at:
            piece = framed[at[0]:at[-1] + FRAGMENT]
            pieces.append(piece)
            marked -= _fragments(piece)
    marks, passages = b"".join(reversed(pieces)), b"".join(reversed(phrases))
    common = [w for w, _ in sorted(words[False].items(), key=lambda x: (-x[1], x[0]))]
    body = b" ".join(reversed(common[:COMMON_WORDS])) + b" "
    filler = b" ".join(common[COMMON_WORDS:] or common)[:len(marks)].rjust(len(marks))
    return CompressionModel(b" " * len(passages) + filler + body, passages + marks + body, short)


def _calibrate(model: CompressionModel, texts: list[str], labels: list[int]) -> list[float]:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.array([model.features(t) for t in texts])
    y = np.array(labels, float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.05 * w)
    return w.tolist()


def train_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CompressionModel:
    """Fit on ``(doc_id, text, toxic)`` rows; at most ``sample_rows`` toxic and twice as many ordinary texts.

    Two thirds of them train the dictionaries and the rest calibrates the threshold. Without
    both labels among the rows, every text scores 0.
    """
    picked = [(r["toxic"], r["text"] or "") for r in labelled.orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    toxic, ordinary = [t for y, t in picked if y == 1], [t for y, t in picked if y != 1]
    if len(toxic) < 3 or len(ordinary) < 3:
        return CompressionModel(b" ", b" ", weights=[0.0] * (2 + len(STEPS)) + [-30.0])
    model = _dictionaries([t for i, t in enumerate(toxic) if i % 3], [t for i, t in enumerate(ordinary) if i % 3])
    held = [(t, 1) for t in toxic[::3]] + [(t, 0) for t in ordinary[::3]]
    model.weights = _calibrate(model, [t for t, _ in held], [y for _, y in held])
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of a fixed pseudo-random choice of labelled documents outside the held-out fifth."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (usable.where("toxic = 1").orderBy(*order).limit(sample_rows)
              .unionByName(usable.where("toxic = 0").orderBy(*order).limit(2 * sample_rows)))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row, in one pass without a shuffle."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [model.score(t) for t in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), step, f"doc_id {kind}, score double")


def drop_toxic(documents: DataFrame, model: CompressionModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, columns unchanged."""
    return documents.where(per_text(model.score, "double") < threshold)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    documents = read(spark, data_dir, "documents")
    model = train_model(labelled_sample(documents, read(spark, data_dir, "labels")))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
