"""Toxicity of whole texts: a recurrent network scores every overlapping window of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.bytewords import LETTERS, hashed_words
from dimforge.llm.recurrent import Adam, Parameters, forward, gradients, new_parameters, projected

WINDOW, STEP = 32, 16
CHARACTERS = 1024
#: At most about this many texts of each label are learned from, and this many bytes of them.
TEXTS_PER_LABEL, BYTES_PER_LABEL = 1500, 6_000_000
#: Windows scored at once.
ROWS = 2048


class Reader:
    """Words as numbers: 0 fills up short windows, 1 is any word outside the vocabulary."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = np.sort(known)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """(words, 3): the word's number, and a bucket for its first and for its last three bytes."""
        out = np.empty(hashes.shape, np.int32)
        at = np.minimum(np.searchsorted(self.known, hashes[:, 0]), max(len(self.known) - 1, 0))
        out[:, 0] = np.where(self.known[at] == hashes[:, 0], at + 2, 1) if len(self.known) else 1
        out[:, 1:] = hashes[:, 1:] % np.uint64(CHARACTERS - 1) + np.uint64(1)
        return out

    def windows(self, hashes: np.ndarray) -> np.ndarray:
        """All windows of WINDOW words, one every STEP words; the last one is filled up."""
        n = len(hashes)
        count = max(1, -(-(n - WINDOW) // STEP) + 1)
        numbers = np.zeros(((count - 1) * STEP + WINDOW, 3), np.int32)
        numbers[:n] = self.numbers(hashes)
        return np.lib.stride_tricks.sliding_window_view(numbers, WINDOW, axis=0)[::STEP].transpose(0, 2, 1)


class ToxicityModel:
    """Scores texts by their worst window."""

    def __init__(self, reader: Reader, parameters: Parameters) -> None:
        self.reader, self.parameters, self.table = reader, parameters, projected(parameters)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([forward(self.parameters, self.table, windows[k : k + ROWS]) for k in range(0, len(windows), ROWS)])

    def scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The largest window score of each text, for runs of texts; long texts are scored part by part."""
        waiting: list[np.ndarray] = []
        size = 0

        def flush() -> np.ndarray:
            first = np.cumsum([0, *map(len, waiting[:-1])])
            worst = np.maximum.reduceat(self.logits(np.concatenate(waiting)), first)
            waiting.clear()
            return 1 / (1 + np.exp(-worst.astype(np.float64)))

        part = STEP * ROWS
        for hashes in hashed_words(texts, LETTERS, ends_too=3):
            hashes = hashes.reshape(-1, 3)
            if len(hashes) > part:
                if waiting:
                    yield flush()
                size = 0
                worst = max(self.logits(self.reader.windows(hashes[k : k + part + WINDOW - STEP])).max() for k in range(0, len(hashes), part))
                yield 1 / (1 + np.exp(-np.array([worst], np.float64)))
                continue
            waiting.append(self.reader.windows(hashes))
            size += len(waiting[-1])
            if size >= ROWS:
                yield flush()
                size = 0
        if waiting:
            yield flush()


def fit(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 12) -> ToxicityModel:
    """Train on texts of hashed words, of which only the whole is labelled.

    A toxic text needs one toxic window, and a clean text has none. So each epoch learns from the
    window that scores worst in each text, besides a random one of each clean text. At first, the
    worst window is the one with the words most typical of toxic texts; the same log odds start the
    first number of each word's embedding. Every word of three or more texts is known, as words of
    languages with few texts are rare among all.
    """
    own = [np.unique(t[:, 0]) for t in texts]
    words, row = np.unique(np.concatenate(own), return_inverse=True)
    label = np.repeat(toxic, [len(t) for t in own])
    bad, good = (np.bincount(row[label == side], minlength=len(words)) for side in (True, False))
    known = np.flatnonzero(bad + good >= 3)
    odds = np.log((bad[known] + 0.5) / (toxic.sum() + 1)) - np.log((good[known] + 0.5) / ((~toxic).sum() + 1))
    odds *= (bad + good)[known] / ((bad + good)[known] + 3)
    reader = Reader(words[known])
    p = new_parameters(len(known) + 2, CHARACTERS)
    p["words"][2:, 0] = odds
    prior = np.append([0, 0], np.maximum(odds, 0))
    windows = [reader.windows(t) for t in texts]
    first = np.cumsum([0, *map(len, windows)])
    every = np.concatenate(windows)
    score = np.concatenate([prior[w[..., 0]].sum(axis=1) for w in windows])
    steps, rng = Adam(p, 0.01), np.random.default_rng(7)
    for _ in range(epochs):
        worst = np.array([a + score[a:b].argmax() for a, b in zip(first, first[1:])])
        clean = np.flatnonzero(~toxic)
        rows = np.append(worst, rng.integers(first[clean], first[clean + 1]))
        wanted = np.append(toxic, np.zeros(len(clean), bool)).astype(np.float32)
        order = rng.permutation(len(rows))
        for k in range(0, len(rows), 64):
            _, g = gradients(p, every[rows[order[k : k + 64]]], wanted[order[k : k + 64]])
            steps.move(g)
        score = ToxicityModel(reader, p).logits(every)
    return ToxicityModel(reader, p)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit a model to documents with a `toxic` label; None unless both labels occur.

    Learns from about TEXTS_PER_LABEL texts or BYTES_PER_LABEL bytes of each label, whichever is less,
    chosen by a hash of doc_id. Long texts are as likely to be chosen as short ones.
    """
    marked = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).where("toxic is not null and doc_id is not null")
    known = docs.select("doc_id", F.octet_length("text").alias("bytes")).where("bytes > 0").join(marked, "doc_id")
    sizes = known.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes")).collect()
    if len(sizes) < 2:
        return None
    shares = {r["toxic"]: min(1.0, TEXTS_PER_LABEL / r["texts"], BYTES_PER_LABEL / r["bytes"]) for r in sizes}
    share = F.when(F.col("toxic"), shares[True]).otherwise(shares[False])
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([h.tobytes() for h in hashed_words(texts, LETTERS, ends_too=3)], pa.binary())

    chosen = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    rows = chosen.select("toxic", words("text").alias("words")).toArrow().sort_by([("toxic", "ascending"), ("words", "ascending")]).to_pylist()
    rows = [r for r in rows if r["words"]]
    toxic = np.array([r["toxic"] for r in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    return fit([np.frombuffer(r["words"], np.uint64).reshape(-1, 3) for r in rows], toxic)


def toxicity_of(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get that of an empty window, and 0 without a model."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *model.scores(texts)]) if model else np.zeros(len(texts)), pa.float64())

    return score(text)


def rate(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.5 on); one row per input row, other columns are ignored."""
    scored = docs.select("doc_id", toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that a model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a model learned from labelled documents that aren't held out."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return rate(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
