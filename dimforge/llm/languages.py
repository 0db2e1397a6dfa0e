"""Language identification in two steps: the language family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.bytewords import BLOCK, row_blocks, text_bytes

GRAMS = 2048
#: At most about this many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: A text is foreign to a language if its trigrams are less usual there than in this share of the learned texts.
RAREST = 0.001
#: Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv", "romance": "ca es fr gl it pt ro", "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu", "turkic": "az kk ky tr uz", "indic": "bn gu hi mr ne pa ur", "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _gram_codes(raw: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes from each place on; letters in lower case, all else as a blank."""
    x = _FOLD[raw].astype(np.uint32)
    latin = (x[1:] >= 0x80) & (x[1:] < 0x9F) & (x[:-1] == 0xC3)
    x[1:][latin] += 32
    mixed = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA77)) ^ (x[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(21)).astype(np.int64)


def gram_profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of texts, one row each: square roots of the trigram counts of the whole text."""
    data, offsets = text_bytes(texts)
    for first, last in row_blocks(offsets, rows=256):
        counts = np.zeros((last - first, GRAMS), np.float32)
        edges = offsets[first : last + 1]
        for at in range(int(edges[0]), int(edges[-1]), BLOCK):
            raw = data[at : min(at + BLOCK + 2, int(edges[-1]))]
            if len(raw) < 3:
                continue
            codes = _gram_codes(raw)
            if last - first > 1:  # all of these texts are in this one block
                owner = np.repeat(np.arange(last - first), np.diff(edges))
                codes = (owner[:-2] * GRAMS + codes)[owner[:-2] == owner[2:]]
            counts += np.bincount(codes, minlength=counts.size).reshape(counts.shape)
        yield np.sqrt(counts)


def unit_rows(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def support_vector_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 200) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated gradient descent.

    Both classes count alike, however many texts they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (4 + penalty)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


class OneVersusOne:
    """A machine for each pair of classes; the class that wins most pairs, and by most, is chosen."""

    def __init__(self, x: np.ndarray, classes: np.ndarray) -> None:
        self.names = sorted(set(classes.tolist()))
        self.pairs = list(combinations(range(len(self.names)), 2))
        picked = [(np.isin(classes, [self.names[a], self.names[b]]), self.names[a]) for a, b in self.pairs]
        self.weights = np.array([support_vector_machine(x[rows], classes[rows] == name) for rows, name in picked], np.float32).reshape(-1, x.shape[1] + 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class chosen for each row, and how sure it is: 0.5 to 1 for a class that wins all its pairs."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-4 * margins))
        votes, least = np.zeros((len(x), len(self.names))), np.ones((len(x), len(self.names)))
        for k, (a, b) in enumerate(self.pairs):
            for name, score in ((a, sure[:, k]), (b, 1 - sure[:, k])):
                votes[:, name] += (score > 0.5) + 0.01 * score
                least[:, name] = np.minimum(least[:, name], score)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(x)), best]


class Usage:
    """How usual trigrams are in one language, so that texts in none of the learned ones can be told.

    A text's usage is the mean log probability of its trigrams. It scatters the more, the shorter the text
    is; `slack` is what learned texts need beyond four deviations of a text of their length.
    """

    def __init__(self, x: np.ndarray, counts: np.ndarray) -> None:
        share = (x**2).mean(axis=0) + 0.02 / GRAMS
        self.log = np.log(share / share.sum()).astype(np.float32)
        self.mean = float(share @ self.log / share.sum())
        self.deviation = float(np.sqrt(share @ (self.log - self.mean) ** 2 / share.sum()))
        self.slack = 0.0
        self.slack = max(0.0, -float(np.quantile(self.above(x, counts), RAREST)))

    def above(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How far each text's usage lies above the least that the language allows."""
        return x**2 @ self.log - self.mean + self.slack + 4 * self.deviation / np.sqrt(np.maximum(counts, 1))


class LanguageModel:
    """Learned from square roots of trigram counts, one row for each text."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray) -> None:
        x, counts = unit_rows(profiles), (profiles**2).sum(axis=1)
        families = np.array([FAMILY_OF.get(code, code) for code in languages.tolist()], object)
        self.family = OneVersusOne(x, families)
        self.within = [OneVersusOne(x[families == name], languages[families == name]) for name in self.family.names]
        self.usage = {name: Usage(x[languages == name], counts[languages == name]) for name in set(languages.tolist())}

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and score of each text, and whether its trigrams are usual in that language."""
        x, counts = unit_rows(profiles), (profiles**2).sum(axis=1)
        family, score = self.family.predict(x)
        names, usual = np.full(len(x), UNKNOWN, object), np.zeros(len(x), bool)
        for k, machine in enumerate(self.within):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, sure = machine.predict(x[rows])
                names[rows] = np.array(machine.names, object)[best]
                score[rows] *= sure
        for name, usage in self.usage.items():
            rows = np.flatnonzero(names == name)
            usual[rows] = usage.above(x[rows], counts[rows]) >= 0
        return names.tolist(), score, usual


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model to rows of text and lang; None if no row has both.

    Learns from about TEXTS_PER_LANGUAGE different texts of each language, chosen by a hash of the text.
    Tasks turn them into profiles, so the driver gets GRAMS numbers for each, however long the texts are.
    """
    known = labelled.select("text", "lang").where(F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN) & _has_letter(F.col("text")))
    counts = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("count")).collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, TEXTS_PER_LANGUAGE / r["count"]))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    chosen = chosen.withColumn("hash", F.xxhash64("text")).dropDuplicates(["lang", "hash"])

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for rows in gram_profiles(texts) for row in rows], pa.binary())

    rows = chosen.select("lang", profile("text").alias("profile")).toArrow().sort_by([("lang", "ascending"), ("profile", "ascending")])
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float16).reshape(-1, GRAMS).astype(np.float32)
    return LanguageModel(x, np.array(rows["lang"].to_pylist(), object))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang, score and usual for a text column, read whole; texts without a letter are `und` with score 0.

    usual tells whether the text looks like the language at all. Texts in other languages and gibberish don't.
    """

    @F.arrow_udf("lang string, score double, usual boolean")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores, usual = [], [np.zeros(0)], [np.zeros(0, bool)]
        for rows in gram_profiles(texts):
            found, score, fits = model.predict(rows) if model else ([UNKNOWN] * len(rows), np.zeros(len(rows)), np.zeros(len(rows), bool))
            names += found
            scores.append(score)
            usual.append(fits)
        columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores), pa.float64()), pa.array(np.concatenate(usual))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "usual"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("usual"))
    return F.when(_has_letter(text), predicted(text)).otherwise(nothing)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of each document; one row per input row, other columns are ignored."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows whose text is in a language that the rows' own labels teach, columns as they are.

    Rows without a letter go, and so do texts that look like none of these languages. If no row has a
    label, every row with a letter stays.
    """
    model = learn(docs)
    return docs.where(language_of(F.col("text"), model)["usual"] if model else _has_letter(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that a model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the documents not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
