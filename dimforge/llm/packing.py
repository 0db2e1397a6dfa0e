"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import checkpoint_dir
from dimforge.llm.vocabulary import PATTERN, Vocabulary, read_vocabulary

GROUP_DOCUMENTS = 4096
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """An encoder with the vocabulary's own ids; the order of ids must be the order of merges."""
    made = [c for _, _, c in vocabulary.merges]
    if made != sorted(made):
        raise ValueError("ids don't follow the order of merges")
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest first into the leftmost bin with room.

    A tournament tree over the bins holds in each node the largest room below it, so the leftmost
    bin that fits is found, and updated, in one walk between root and leaf.
    """
    size = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < size:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - size, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pieces_of(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids, closed by end_id and cut every `capacity` ids, as one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                rows += [(doc_id, s, min(capacity, len(ids) - s), zlib.crc32(ids[s : s + capacity].tobytes()), len(ids)) for s in range(0, len(ids), capacity)]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Place every document's ids in sequences of at most `capacity` ids; one row per piece.

    A document is encoded once, closed by `end_id` and cut into full sequences and a rest. Full pieces
    are sequences of their own. The rests, one for each document at most, go to random groups of about
    GROUP_DOCUMENTS, and each group packs its own by first fit, longest first. Only lengths and checksums
    are stored and shuffled, never texts or ids.

    A null or empty text is the single id `end_id`. Repeated rows and rows without doc_id are packed each
    on their own. An empty table gives no row. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    numbered = pieces_of(docs, read_vocabulary(tokenizer), capacity, end_id).withColumn("number", F.monotonically_increasing_id())
    pieces = numbered.checkpoint()  # a retried task must not number its pieces anew
    full, rests = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rests.count() // GROUP_DOCUMENTS))

    def place(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("number", ignore_index=True)
        bins, offsets = first_fit(pieces["length"].to_numpy(), capacity)
        return pieces.drop(columns=["bunch", "number"]).assign(sequence_id=2 * ((int(key[0]) << 32) + bins), offset=offsets)

    bunch = F.pmod(F.xxhash64("number"), F.lit(groups)).alias("bunch")
    placed = rests.select("*", bunch).groupBy("bunch").applyInPandas(place, f"{PIECES}, sequence_id long, offset long")
    whole = full.select(*placed.columns[:5], (2 * F.col("number") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(whole)


def document_sequences(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
