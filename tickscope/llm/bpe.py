"""Byte-level BPE encoding and decoding with a rank queue.

A text is split by the vocabulary's pattern and each piece is merged on its
own. The merge order comes from a queue over merge ranks: a bucket per rank
holds the positions (of a linked list of parts) where that merge applies, a
two-level bitmap tells which buckets are filled, and find-first-set picks the
lowest one. Entries whose pair has changed since are skipped when they come
up, so a piece of n bytes costs O(n log n) however long it is.

NULL and empty texts encode to no tokens. Special tokens are not recognised;
their strings are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tickscope.llm._tables import map_batches, read

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_BITS = 256
CACHED_PIECES = 600_000


class Codec:
    """Encoder and decoder of one vocabulary (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.bitmap = [0] * (max(ranks.values(), default=0) // WORD_BITS + 1)
        self.bits = [1 << i for i in range(max(WORD_BITS, len(self.bitmap)))]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.inner_space = regex.compile(r" (?=\s|$)").search
        self.pieces = _Cache(lambda piece: np.array(self.merge(piece.encode()), "<u4").tobytes())
        self.words = _Cache(lambda word: self._encode_pieces(" " + word))

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece.

        ``after`` and ``before`` link the parts by their start; ``pair`` is the rank at which a
        part merges with the next one. ``filled`` marks the words of the rank bitmap that have bits.
        """
        ranks, bitmap, bits = self.ranks, self.bitmap, self.bits
        if piece in ranks:
            return [ranks[piece]]
        rank_of = ranks.get
        n = len(piece)
        after = list(range(1, n + 2))
        before = list(range(-1, n))
        pair = [rank_of(piece[i:i + 2], -1) for i in range(n - 1)]
        pair.append(-1)
        buckets: dict[int, list[int]] = {}
        filled = 0
        fresh = [(rank, i) for i, rank in enumerate(pair) if rank >= 0]
        while True:
            for rank, i in fresh:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word = rank // WORD_BITS
                    bitmap[word] |= bits[rank % WORD_BITS]
                    filled |= bits[word]
            if not filled:
                break
            word = (filled & -filled).bit_length() - 1
            marks = bitmap[word]
            rank = word * WORD_BITS + (marks & -marks).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                marks &= marks - 1
                bitmap[word] = marks
                if not marks:
                    filled &= filled - 1
            fresh = []
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = pair[i] = -1
            if end < n:
                before[end] = i
                rank = pair[i] = rank_of(piece[i:after[end]], -1)
                if rank >= 0:
                    fresh.append((rank, i))
            if i:
                start = before[i]
                rank = pair[start] = rank_of(piece[start:end], -1)
                if rank >= 0:
                    fresh.append((rank, start))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        The split pattern always starts a new piece at a space before a non-space, so a text
        whose spaces all are of that kind goes word by word.
        """
        for cache in (self.pieces, self.words):
            if len(cache) > CACHED_PIECES:
                cache.clear()
        if not text or self.inner_space(text):
            return self._encode_pieces(text or "")
        first, *words = text.split(" ")
        return self._encode_pieces(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Cache(dict):
    """Encoded strings seen so far; a missing one is encoded on first use. Long ones are not kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= 64:
            self[text] = ids
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_kept: list[Codec] = []


def _codec(ranks: Broadcast) -> Codec:
    """The codec of a broadcast vocabulary. The worker's last one stays, with the pieces it has encoded."""
    if not _kept or _kept[0].ranks != ranks.value:
        _kept[:] = [Codec(ranks.value)]
    return _kept[0]


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, the ids as an array, and SHA-256 digests of the ids and of the decoded bytes.

    The digests are lower-case hex; that of the ids reads them as little-endian
    unsigned 32-bit integers. The decoded bytes come from the ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(shared)
        encoded = [codec.encode(text) for text in batch.column(1).to_pylist()]
        sizes = [len(ids) // 4 for ids in encoded]
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("i4"))
        return pa.record_batch({
            "doc_id": batch.column(0),
            "n_tokens": pa.array(sizes, pa.int64()),
            "ids": pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), "<i4"))),
            "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded], pa.string()),
        })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), step,
                       f"doc_id {kind}, n_tokens bigint, ids array<int>, ids_sha256 string, decoded_sha256 string")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text`` of rows holding ``ids``; bytes that are no UTF-8 become replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(shared)
        texts = [codec.decode(np.array(ids or [], "<u4").tobytes()).decode(errors="replace")
                 for ids in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), step, f"doc_id {kind}, text string")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_corpus(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    ranks = read_ranks(rank_file or default_rank_file())
    return encode_documents(read(spark, data_dir, "documents"), ranks).drop("ids")
