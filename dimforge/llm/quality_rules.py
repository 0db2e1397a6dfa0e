"""Quality rules for documents: a table of thresholds turned into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
BLANKS = " \t\n\x0b\f\r"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from has have in is it of on or that the this to was were with "
    "als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von war wie zu "
    "au aux avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui se sur un une "
    "al como con del el ella era las lo los más mi no para pero por si su sus una y"
).split()


class Rule(NamedTuple):
    """A text fails if measure / per lies outside [least, most]; None leaves that side open.

    Texts of fewer than from_words words are too short for the ratio to mean anything and pass.
    """

    measure: str
    per: str
    least: float | None
    most: float | None
    from_words: int = 0


#: Thresholds of the default verdict, on the measures that `measured` computes.
RULES = (
    Rule("word_chars", "n_words", 2.0, 12.0),
    Rule("n_symbols", "n_words", None, 0.25),
    Rule("n_stop_words", "n_words", 0.02, None, from_words=50),
    Rule("n_dup_lines", "n_lines", None, 0.4),
)


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Only texts that have a repeated window are sorted.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, hashes)


def _covered(hashes: Column) -> Column:
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(x: Column, k: Column, windows: Column) -> Column:
        near = [F.get(windows, k + d)["h"] for d in (-1, 1)]
        return F.coalesce(near[0] == x["h"], F.lit(False)) | F.coalesce(near[1] == x["h"], F.lit(False))

    # A one-element array binds the sorted windows to a name, so they are sorted once per text.
    places = F.get(F.transform(F.array(ordered), lambda w: F.sort_array(F.transform(F.filter(w, lambda x, k: repeated(x, k, w)), lambda x: x["i"]))), F.lit(0))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last"))
    return F.aggregate(places, start, step, lambda acc: acc["n"])


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text, computed without shuffling or user functions."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    parts = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    parts = parts.withColumn("windows", _repeat_words(F.col("words")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    stops = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    long = lambda c: c.cast("long")
    return parts.select(
        "doc_id",
        long(F.size("words")).alias("n_words"),
        long(F.length("text") - _occurrences(F.col("text"), BLANKS)).alias("word_chars"),
        long(_occurrences(F.col("text"), "#*$%&|<>")).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.when(repeats, _covered(F.col("windows"))).otherwise(0)).alias("n_repeat_words"),
        long(F.size(stops)).alias("n_stop_words"),
        long(F.size("lines")).alias("n_lines"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression of all rules; a ratio to zero passes."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = F.when(F.col("n_words") >= rule.from_words, F.try_divide(rule.measure, rule.per))
        for limit, holds in ((rule.least, ratio >= rule.least), (rule.most, ratio <= rule.most)):
            if limit is not None:
                verdict &= F.coalesce(holds, F.lit(True))
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of every document and whether it is kept.

    base_failed marks texts of under ten words or with over a fifth of their words in repeated
    windows; other texts are kept if they pass every rule. Null and empty texts have no words, so
    they fail. One row per input row, repeated rows included; other columns are ignored.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document of the documents table."""
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet"))
