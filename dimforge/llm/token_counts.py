"""Token counts of whole texts by byte-pair merging that never builds the tokens."""

from __future__ import annotations

import os
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.vocabulary import PATTERN, Vocabulary, read_vocabulary

CACHED_PIECES = 1_000_000
#: Longer texts are split lazily, so that their pieces never exist all at once.
LONG_TEXT = 1 << 22


class PieceCounts(dict):
    """Tokens of each text piece, kept for repeated pieces; emptied when it holds CACHED_PIECES."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.bytes = [vocabulary.ids[bytes([b])] for b in range(256)]
        self.merged = {(a << 32) | b: (rank << 32) | c for rank, (a, b, c) in enumerate(vocabulary.merges)}

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = count = self.merge(piece.encode("utf-8", "surrogatepass"))
        return count

    def merge(self, piece: bytes) -> int:
        """Initial symbols minus merges.

        A heap yields the lowest-ranked adjacent pair, leftmost first; a doubly linked list keeps
        neighbours, so each merge touches only the two pairs beside it.
        """
        merged = self.merged
        symbol = [self.bytes[b] for b in piece]
        n = left = len(symbol)
        heap = []
        for i in range(n - 1):
            pair = (symbol[i] << 32) | symbol[i + 1]
            if pair in merged:
                heap.append((merged[pair], i, pair))
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            value, i, pair = heappop(heap)
            j = after[i]
            if j >= n or symbol[i] < 0 or (symbol[i] << 32) | symbol[j] != pair:
                continue
            symbol[i], symbol[j] = value & 0xFFFFFFFF, -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = (symbol[i] << 32) | symbol[k]
                if pair in merged:
                    heappush(heap, (merged[pair], i, pair))
            h = before[i]
            if h >= 0:
                pair = (symbol[h] << 32) | symbol[i]
                if pair in merged:
                    heappush(heap, (merged[pair], h, pair))
        return left


def token_counter(vocabulary: Vocabulary):
    """A function from a text to its number of tokens; special texts inside it count as one token."""
    pieces, pattern = PieceCounts(vocabulary), regex.compile(PATTERN)
    special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))) if vocabulary.special else None

    def plain(text: str) -> int:
        found = pattern.findall(text) if len(text) < LONG_TEXT else (m.group() for m in pattern.finditer(text))
        return sum(map(pieces.__getitem__, found))

    def count(text: str) -> int:
        if special is None or not special.search(text):
            return plain(text)
        parts = special.split(text)
        return len(parts) - 1 + sum(map(plain, parts))

    return count


def n_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""
    counter = []

    @F.arrow_udf("long")
    def tokens(column: pa.Array) -> pa.Array:
        if not counter:
            counter.append(token_counter(vocabulary))
        return pa.array([counter[0](t.as_py() or "") for t in column], pa.int64())

    return tokens(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than `limit` tokens.

    One row per input row, repeated rows and null ids included. A null text counts as empty: 0 bytes
    and 0 tokens. Other columns are ignored. Nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text, read_vocabulary(tokenizer)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the documents table, by the byte-level vocabulary in the tokenizer folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
