"""Unigram token counts, scored once per shared prefix.

A pre-token (a word with its leading space, say) is segmented into the
vocabulary's tokens with the highest total score. The distinct pre-tokens of a
batch form a trie; walking it in sorted order is a depth-first visit, and the
forward scores of the current path stay on a stack, so words with a common
prefix share its scores. The token count of the best segmentation is stored
where a pre-token ends, and a document's count is the sum over its pre-tokens.

A token's score is the log probability that Zipf's law gives its rank. Of equal
scores the segmentation with fewer tokens wins. Every byte is a token, so every
text can be segmented. NULL and empty texts have no tokens.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tickscope.llm._tables import map_batches, read
from tickscope.llm.bpe import SPLIT_PATTERN, default_rank_file, read_ranks

CACHED_WORDS = 1_000_000


class UnigramCounter:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.scores = {token: -log(rank + 2) for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.counts: dict[str, int] = {}

    def count_new(self, words: set[str]) -> None:
        """Store the token count of each distinct pre-token.

        ``best[j]`` is the (score, -tokens) of the best segmentation of the first ``j`` bytes, and
        ``open_at[j]`` the places where a token running past ``j`` can have started.
        """
        scores, prefixes = self.scores, self.prefixes
        best, open_at, path = [(0.0, 0)], [[]], b""
        for word, text in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del best[shared + 1:], open_at[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                running, top = [], None
                for start in (*open_at[-1], end - 1):
                    piece = word[start:end]
                    if piece in prefixes:
                        running.append(start)
                        if piece in scores:
                            score, tokens = best[start]
                            value = (score + scores[piece], tokens - 1)
                            if top is None or value > top:
                                top = value
                best.append(top)
                open_at.append(running)
            path = word
            self.counts[text] = -best[-1][1]

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        split = [self.split(text or "") for text in texts]
        self.count_new({word for words in split for word in words if word not in self.counts})
        return [sum(map(self.counts.__getitem__, words)) for words in split]


_kept: list[UnigramCounter] = []


def count_tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not _kept or _kept[0].ranks != shared.value:
            _kept[:] = [UnigramCounter(shared.value)]
        counts = _kept[0].count(batch.column(1).to_pylist())
        return pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), step, f"doc_id {kind}, n_tokens bigint")


def count_corpus_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Unigram token count of every document."""
    return count_tokens(read(spark, data_dir, "documents"), read_ranks(rank_file or default_rank_file()))
