"""SentencePiece ids of whole texts, and the texts that ids stand for, through a table of distinct words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.marked_words import MARKED, MARKER, PieceModel, WordTable

WORD_START = re.compile(f"(?<=[^ {MARKER}])[ {MARKER}]")


class SegmentedWords(WordTable):
    """The ids of a marked word as 32-bit numbers, and the text they decode to."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model

    def solve(self, words: list[str]) -> Iterator[tuple[bytes, str]]:
        ids = self.model.ids(words)
        for word, own, text in zip(words, ids, self.model.model.decode(ids, num_threads=1) if ids else ()):
            yield array("i", own).tobytes(), word if word == " " + text else " " + text


def encoded(text: Column, model_file: str) -> Column:
    """A struct of ids (array) and decoded (text) for a text column, read whole; null counts as empty.

    The ids are those of the model for the whole text, closed by its end id. decoded is the text that
    the ids give back: the text itself, but for markers in it that become blanks.
    """
    tables: list[SegmentedWords] = []

    @F.arrow_udf("ids array<int>, decoded string")
    def segment(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(SegmentedWords(PieceModel(model_file)))
        table = tables[0]
        end = array("i", [table.model.end_id]).tobytes()
        ids, decoded = [[] for _ in texts], [[] for _ in texts]
        for row, results in chain.from_iterable(table.of_texts(texts, WORD_START, MARKED)):
            pieces, words = zip(*results)
            ids[row].append(b"".join(pieces))
            decoded[row].append("".join(words))
        ids = [b"".join([*found, end]) for found in ids]
        decoded = ["".join(found)[1:] for found in decoded]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        numbers = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), numbers), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return segment(text)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and decoded of each document.

    One row per input row, repeated rows and null ids included. A null or empty text has the end id
    alone and decodes to empty text. Texts of any length are read whole. Other columns are ignored.
    Nothing is shuffled.
    """
    return docs.select("doc_id", encoded(F.col("text"), model_file).alias("found")).select("doc_id", "found.*")


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of the ids of every document, and of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), model_file)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join("ids", " ")).alias("ids_sha256"),
                        digest(F.col("decoded")).alias("decoded_sha256"))
