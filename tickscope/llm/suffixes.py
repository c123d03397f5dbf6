"""Removal of byte strings that an earlier document holds, with suffix arrays.

Every string of ``min_bytes`` bytes that also starts in a document with a
smaller ``doc_id`` is removed, overlaps included, judged on the input.

The corpus is cut into shards so that equal strings meet: each string belongs to
its minimizer, the smallest of its short substrings by hash, and consecutive
strings with the same one form a segment. Equal segments are folded first, in the
task that reads them and then over all documents: the smallest ``doc_id`` holds the
segment, the others lose it. What is left are different segments around the same
minimizer. These go to a shard, where a suffix array is built by induced sorting
and common prefixes, taken in text order, tell which of their strings are equal.

Segments travel packed, many to a row, and removed places as runs. A minimizer
with more than ``SPLIT_SEGMENTS`` different segments is dealt by string instead,
so that it doesn't fill one shard.

NULL texts are empty. Rows whose ``doc_id`` is missing or no whole number have no
place in the order: they lose nothing and cost others nothing. A ``doc_id`` should
name one text; rows that repeat both count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm._tables import map_batches, read
from tickscope.session import new_work_dir

MIN_BYTES = 50
SEED_BYTES = 16
SHARD_BYTES = 8_000_000
SPLIT_SEGMENTS = 100_000
GROUP_BYTES = 32_000_000  # text whose segments are compared in one group, and held at once by a reading task
SLICE_BYTES = 4_000_000  # longer texts are cut into segments slice by slice
SEPARATOR = 0xFF  # occurs in no UTF-8 text


def _induce(text: np.ndarray, falls: np.ndarray, seeds: list[np.ndarray]) -> np.ndarray:
    """Suffixes in order, from the leftmost-smaller ones ``seeds`` (by first byte, each in order).

    ``falls`` marks suffixes greater than their right neighbour. Each byte's bucket is handled as
    whole arrays: what a bucket adds to itself is its next wave.
    """
    none = np.empty(0, np.int64)

    def scan(order, first, late, wanted):
        buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
        if len(first):
            buckets[text[first[0]]].append(first)
        for byte in order:
            done, tail = 0, late[byte]
            while done < len(buckets[byte]) or len(tail):
                if done < len(buckets[byte]):
                    wave = np.concatenate(buckets[byte][done:])
                    done = len(buckets[byte])
                else:
                    wave, tail = tail, none
                left = wave[wave > 0] - 1
                left = left[falls[left] == wanted]
                keys = text[left]
                by_byte = np.argsort(keys, kind="stable")
                left, keys = left[by_byte], keys[by_byte]
                cuts = np.flatnonzero(np.diff(keys)) + 1
                for part in np.split(left, cuts) if len(left) else ():
                    buckets[text[part[0]]].append(part)
        return [np.concatenate(b) if b else none for b in buckets]

    falling = scan(range(256), np.array([len(text) - 1]), seeds, True)
    rising = scan(range(255, -1, -1), none, [b[::-1] for b in falling], False)
    return np.concatenate([part for f, r in zip(falling, rising) for part in (f, r[::-1])])


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the reduced text, whose alphabet is too large for buckets, by doubling.

    A rank is the first place of its group in the order; only groups of several suffixes are sorted again.
    """
    n, width = len(names), 1
    order, slots, rank = np.arange(n), np.arange(n), np.zeros(n, np.int64)
    pair = names
    while len(slots):
        by_pair = np.argsort(pair, kind="stable")
        order[slots] = at = order[slots][by_pair]
        pair = pair[by_pair]
        first = np.append(True, pair[1:] != pair[:-1])
        rank[at] = np.maximum.accumulate(np.where(first, slots, 0))
        slots = slots[~(first & np.append(first[1:], True))]
        at = order[slots]
        after = np.where(at + width < n, rank[np.minimum(at + width, n - 1)] + 1, 0)
        pair = rank[at] * (n + 1) + after
        width *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in lexicographic order; a prefix sorts first."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run_falls = np.append(text[run_ends[:-1] + 1] < text[run_ends[:-1]], True)
    falls = np.repeat(run_falls, np.diff(run_ends, prepend=-1))
    lms = np.flatnonzero(falls[:-1] & ~falls[1:]) + 1

    def by_byte(starts: np.ndarray) -> list[np.ndarray]:
        keys = text[starts]
        sizes = np.bincount(keys, minlength=256)
        return np.split(starts[np.argsort(keys, kind="stable")], np.cumsum(sizes)[:-1])

    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        ordered = _induce(text, falls, by_byte(lms))
        ordered = ordered[is_lms[ordered]]
        place = np.empty(n, np.int64)
        place[lms] = np.arange(len(lms))
        size = np.append(np.diff(lms) + 1, n)[place[ordered]]
        same = size[1:] == size[:-1]
        same &= ordered[1:] + size[1:] <= n
        same &= ordered[:-1] + size[:-1] <= n
        left, step = np.flatnonzero(same), 0
        while len(left):
            equal = text[ordered[left] + step] == text[ordered[left + 1] + step]
            same[left[~equal]] = False
            step += 1
            left = left[equal & (size[left] > step)]
        names = np.empty(len(lms), np.int64)
        names[place[ordered]] = np.concatenate([[0], np.cumsum(~same)])
        lms = lms[_order_of_names(names)]
    return _induce(text, falls, by_byte(lms))


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """By text position: whether the suffix has its first ``length`` (8 at least) bytes in common with the one before it in order."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    left = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(len(text))) + length <= len(text)))
    for at in (*range(0, length - 8, 8), length - 8):
        left = left[words[left + at] == words[before[left] + at]]
    shared = np.zeros(len(text), bool)
    shared[left] = True
    return shared


def owned_before(segments: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes that a segment of a smaller owner holds too.

    Returns the number of the segment, and the first start and the end of the starts within it.
    """
    sizes = np.array([len(s) + 1 for s in segments])
    text = np.frombuffer(b"".join(s + bytes([SEPARATOR]) for s in segments), np.uint8)
    order = suffix_array(text)
    shared = shares_prefix(text, order, length)
    owner = np.repeat(owners, sizes)
    groups = np.flatnonzero(~shared[order])
    smallest = np.minimum.reduceat(owner[order], groups)
    earlier = np.empty(len(text), bool)
    earlier[order] = np.repeat(smallest, np.diff(groups, append=len(text))) < owner[order]
    ends = np.cumsum(sizes)
    number = np.repeat(np.arange(len(sizes)), sizes)
    earlier &= np.arange(len(text)) < (ends - length)[number]
    edges = np.diff(earlier.astype(np.int8), prepend=0, append=0)
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    at = number[low]
    return at, low - (ends - sizes)[at], high - (ends - sizes)[at]


def segments_of(text: bytes, length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimizer hash, first and last start of each run of ``length``-byte strings with the same minimizer."""
    n = len(text) - length + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 3
    with np.errstate(over="ignore"):
        h = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        factor, width = np.uint64(0x9E3779B97F4A7C15), 1
        while width < SEED_BYTES:
            h = h[:-width] * factor + h[width:]
            h ^= h >> np.uint64(29)
            factor, width = factor * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1), 2 * width
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
    span, low, width = length - SEED_BYTES + 1, h, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = span - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    starts = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
    return low[starts].view(np.int64), starts, np.append(starts[1:], n) - 1


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, all first bytes, then all second bytes and so on: runs of zeros compress well."""
    values = np.stack(columns).astype("<i8")
    return values.view("u1").reshape(*values.shape, 8).transpose(0, 2, 1).tobytes()


def _unpack(packed: list[bytes], n_columns: int) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(p, "u1").reshape(n_columns, 8, -1).transpose(0, 2, 1)).view("<i8")[..., 0]
             for p in packed if p]
    return np.concatenate(parts, axis=1) if parts else np.empty((n_columns, 0), "<i8")


def _cuts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)


def _joined(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Runs in order of document and place, with adjacent ones made one."""
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order]
    begins = np.append(True, (doc[1:] != doc[:-1]) | (low[1:] != high[:-1]))[:len(doc)]
    return np.stack([doc[begins], low[begins], high[np.append(begins[1:], True)[:len(doc)]]])


def _by_group(groups: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The columns packed once per group."""
    order = np.argsort(groups, kind="stable")
    groups, columns = groups[order], [c[order] for c in columns]
    cuts = _cuts(groups)
    return groups[cuts[:-1]].tolist(), [_pack(*(c[a:b] for c in columns)) for a, b in zip(cuts, cuts[1:])]


def _home(doc: np.ndarray, n_groups: int) -> np.ndarray:
    return ((doc.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype("i8") % n_groups


def _segments(texts: DataFrame, length: int, n_groups: int) -> DataFrame:
    """Packed segments by ``part`` (of their minimizers), and packed runs that repeat a segment of the same task."""

    def fold(held: list[tuple]) -> pa.RecordBatch:
        key, content, doc, start, size = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((doc, content))
        cuts = _cuts(content[order])
        later = np.empty(len(key), bool)
        later[order] = doc[order] > np.repeat(doc[order][cuts[:-1]], np.diff(cuts))
        gone = _joined(doc[later], start[later], (start + size - length + 1)[later])
        key, content, doc, start, size = (c[~later] for c in (key, content, doc, start, size))
        part = (key & np.uint64(0xFFFFFF)).astype("i8") % n_groups
        minimizer = (key >> np.uint64(24)).astype("i8")
        order = np.argsort(minimizer)
        parts, packed = _by_group(part[order], *(c[order] for c in (minimizer, content, doc, start, size)))
        runs = [b""] * len(parts)
        if parts:
            runs[int(doc[0]) % len(parts)] = _pack(*gone)
        return pa.record_batch([pa.array(parts, pa.int64()), pa.array(packed, pa.binary()), pa.array(runs, pa.binary())],
                               ["part", "segments", "gone"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                raw = (text.as_py() or "").encode()
                for at in range(0, len(raw) - length + 1, SLICE_BYTES):
                    piece = raw[at:at + SLICE_BYTES + length - 1]
                    keys, first, last = segments_of(piece, length)
                    ends = last + length
                    content = np.array([xxhash.xxh64_intdigest(piece[a:b]) for a, b in zip(first.tolist(), ends.tolist())], "u8")
                    held.append((keys.view("u8"), content.view("i8"), np.full(len(keys), doc_id.as_py()), first + at, ends - first))
                    held_bytes += len(piece)
                    if held_bytes >= GROUP_BYTES:
                        yield fold(held)
                        held, held_bytes = [], 0
        if held:
            yield fold(held)

    return texts.where("id IS NOT NULL").select("id", "text").mapInArrow(run, "part bigint, segments binary, gone binary")


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` as tables of about ``SHARD_BYTES`` of pieces that never part a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if size >= SHARD_BYTES and len(keys):
            last = held[-1].column(0)[-1].as_py()
            same = int(np.searchsorted(keys, last, side="right"))
            if same < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, size, batch = [], 0, batch.slice(same)
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _fold_segments(segments: DataFrame, length: int, n_groups: int, split: int) -> DataFrame:
    """Per document ``id``: ``gone``, runs that repeat a segment, and ``open``, segments still to be compared."""

    def fold(table: pa.Table) -> pa.Table:
        key, content, doc, start, size = _unpack(table.column("segments").to_pylist(), 5)
        order = np.lexsort((doc, content, key))
        key, content, doc, start, size = (c[order] for c in (key, content, doc, start, size))
        keys = _cuts(key)
        begins = np.zeros(len(key) + 1, bool)
        begins[keys] = True
        begins[_cuts(content)] = True
        texts = np.flatnonzero(begins)
        later = doc > np.repeat(doc[texts[:-1]], np.diff(texts))
        n_texts = np.add.reduceat(begins[:-1].astype("i8"), keys[:-1]) if len(key) else np.empty(0, "i8")
        several = np.minimum.reduceat(doc, keys[:-1]) < np.maximum.reduceat(doc, keys[:-1]) if len(key) else np.empty(0, bool)
        n_texts = np.repeat(np.where(several, n_texts, 0), np.diff(keys))
        left = ~later & (n_texts > 1)
        shard = key[left] * n_groups + table.column("part")[0].as_py()
        by_string = np.where(n_texts[left] > split, -1, 1)
        gone = np.concatenate([_unpack(table.column("gone").to_pylist(), 3),
                               np.stack([doc[later], start[later], (start + size - length + 1)[later]])], axis=1)
        homes = [_by_group(_home(gone[0], n_groups), *gone),
                 _by_group(_home(doc[left], n_groups), doc[left], shard, start[left], size[left] * by_string)]
        return pa.table({"home": pa.array(homes[0][0] + homes[1][0], pa.int64()),
                         "gone": pa.array(homes[0][1] + [b""] * len(homes[1][0]), pa.binary()),
                         "open": pa.array([b""] * len(homes[0][0]) + homes[1][1], pa.binary())})

    def by_document(table: pa.Table) -> pa.Table:
        gone = _joined(*_unpack(table.column("gone").to_pylist(), 3))
        left = _unpack(table.column("open").to_pylist(), 4)
        runs = dict(zip(*_by_group(gone[0], *gone[1:])))
        pieces = dict(zip(*_by_group(left[0], *left[1:])))
        ids = sorted(runs.keys() | pieces.keys())
        return pa.table({"id": pa.array(ids, pa.int64()), "gone": pa.array([runs.get(i, b"") for i in ids], pa.binary()),
                         "open": pa.array([pieces.get(i) for i in ids], pa.binary())})

    return (segments.groupBy("part").applyInArrow(fold, "home bigint, gone binary, open binary")
            .groupBy("home").applyInArrow(by_document, "id bigint, gone binary, open binary"))


def _compare_segments(texts: DataFrame, folded: DataFrame, length: int) -> DataFrame:
    """``id`` and ``gone``: runs of open segments whose strings a different segment of a smaller ``id`` holds."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        shards, ids, starts, pieces = [], [], [], []
        for doc_id, text, left in zip(*batch.columns):
            if not left.is_valid:
                continue
            raw = (text.as_py() or "").encode()
            for shard, start, size in _unpack([left.as_py()], 3).T.tolist():
                strings = [(start, size)] if size > 0 else [(start + i, length) for i in range(-size - length + 1)]
                for at, n in strings:
                    piece = raw[at:at + n]
                    shards.append(shard if size > 0 else xxhash.xxh64_intdigest(piece) - 2**63)
                    ids.append(doc_id.as_py())
                    starts.append(at)
                    pieces.append(piece)
        return pa.record_batch([pa.array(shards, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                pa.array(pieces, pa.binary())], ["shard", "id", "start", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
            at, low, high = owned_before(table.column("piece").to_pylist(), ids, length)
            docs, runs = _by_group(ids[at], low + starts[at], high + starts[at])
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(runs, pa.binary())], ["id", "gone"])

    # texts stay on the left and unfiltered, so that this join and the last one share one shuffle of them
    left = folded.select(F.col("id").alias("of"), "open").where("open IS NOT NULL")
    joined = texts.join(left, F.col("id") == F.col("of"), "left").select("id", "text", "open")
    return (map_batches(joined, cut, "shard bigint, id bigint, start bigint, piece binary")
            .repartition("shard").sortWithinPartitions("shard").mapInArrow(compare, "id bigint, gone binary"))


def drop_repeated_strings(documents: DataFrame, length: int = MIN_BYTES, split: int = SPLIT_SEGMENTS) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the remaining bytes ``kept``."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.expr("try_cast(doc_id AS bigint)").alias("id"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // GROUP_BYTES)
    folder = new_work_dir(spark, "segments")
    _fold_segments(_segments(texts, length, n_groups), length, n_groups, split).write.parquet(folder)
    folded = spark.read.parquet(folder)
    gone = (folded.select("id", "gone").unionAll(_compare_segments(texts, folded, length))
            .groupBy(F.col("id").alias("of")).agg(F.collect_list("gone").alias("gone")))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, gone in zip(batch.column(1), batch.column(2)):
            raw = (text.as_py() or "").encode()
            edge = np.zeros(len(raw) + length + 1, np.int32)
            low, high = _unpack(gone.as_py() or [], 2)
            fits = high <= len(raw) - length + 1
            np.add.at(edge, low[fits], 1)
            np.add.at(edge, high[fits] + length - 1, -1)
            cut = np.cumsum(edge)[:len(raw)] > 0
            kept = np.frombuffer(raw, np.uint8)[~cut].tobytes()
            rows.append((len(raw), int(cut.sum()), int((np.diff(cut.astype(np.int8), prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.record_batch([batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds))],
                               ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = texts.join(gone, F.col("id") == F.col("of"), "left").select("doc_id", "text", "gone")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(joined, step, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def dedup_corpus_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after the removal of 50-byte strings that earlier documents hold."""
    return drop_repeated_strings(read(spark, data_dir, "documents")).drop("kept")
