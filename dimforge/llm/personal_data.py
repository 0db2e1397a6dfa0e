"""Personal data in texts: patterns find protected values, and corpus statistics the words that give them away."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of a protected value that count as its context, and how far they are looked for.
CONTEXT_WORDS, CONTEXT_REACH = 5, 200
#: Words are weighed against the values in the same or a neighbouring stretch of so many characters.
STRETCH = 2000
#: A word gives a value away if so many texts hold it near the value, in different contexts, and it tells this share of its information.
LEAST_CONTEXTS, DISCLOSED = 3, 0.5
#: It does so even in texts without the value if this share of all texts with the word hold the value.
ALONE = 0.5
BROADCAST_ROWS = 1_000_000

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = "array<struct<kind: string, start: long, end: long>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each '@' is looked at once, so the time grows with the text's length only."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all protected values, by start and then kind."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def free_words(text: str, spans: list[tuple[int, int, int]], low: int = 0, high: int | None = None) -> Iterator[tuple[int, int]]:
    """(start, end) of the words between two places that aren't part of a protected value; spans are in order."""
    k, done = 0, 0
    for m in WORD.finditer(text, low, len(text) if high is None else high):
        while k < len(spans) and spans[k][0] < m.end():
            done = max(done, spans[k][2])
            k += 1
        if m.start() >= done:
            yield m.start(), m.end()


def _hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def term_hash(word: str) -> int:
    """The hash that Spark's xxhash64 gives a string."""
    return int.from_bytes(xxhash.xxh64_digest(word.encode("utf-8", "surrogatepass"), seed=42), "big", signed=True)


def values_in(text: Column) -> Column:
    """Each protected value of a text column: its hash, that of the words around it, and its stretch; null has none."""

    @F.arrow_udf("array<struct<entity: long, context: long, stretch: long>>")
    def values(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            spans, row = base_spans(text), []
            for start, _, end in spans:
                low = max(0, start - CONTEXT_REACH)
                left = [text[a:b] for a, b in free_words(text, spans, low, start) if a > low or not low][-CONTEXT_WORDS:]
                right = [text[a:b] for a, b in free_words(text, spans, end, min(len(text), end + CONTEXT_REACH))][:CONTEXT_WORDS]
                row.append({"entity": _hashed(text[start:end].lower()), "context": _hashed(" ".join(left + right).lower()), "stretch": start // STRETCH})
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("stretch", pa.int64())])))

    return values(text)


def terms_in(text: Column) -> Column:
    """The hashes of the different words in each stretch of a text column, but for words inside protected values."""

    @F.arrow_udf("array<struct<term: long, stretch: long>>")
    def terms(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            found = {(text[a:b].lower(), a // STRETCH) for a, b in free_words(text, base_spans(text))}
            rows.append([{"term": term_hash(word), "stretch": stretch} for word, stretch in found])
        return pa.array(rows, pa.list_(pa.struct([("term", pa.int64()), ("stretch", pa.int64())])))

    return terms(text)


def spans_in(text: Column, revealing: Column) -> Column:
    """The spans of protected values in a text column, and of all places of the words whose hashes are given; null has none."""

    @F.arrow_udf(f"struct<base: {SPANS}, terms: {SPANS}>")
    def found(texts: pa.Array, revealing: pa.Array) -> pa.Array:
        rows = []
        for text, telling in zip(texts, revealing):
            text, telling = text.as_py() or "", frozenset(telling.as_py() or ())
            spans = base_spans(text)
            words = free_words(text, spans) if telling else ()
            rows.append({"base": [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans],
                         "terms": [{"kind": "term", "start": a, "end": b} for a, b in words if term_hash(text[a:b].lower()) in telling]})
        return pa.array(rows, pa.struct([("base", pa.list_(SPAN)), ("terms", pa.list_(SPAN))]))

    return found(text, revealing)


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def words_of(texts: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns and ``term``, the hash of a word, once for each different word of a text."""
    split = F.array_distinct(F.transform(F.split("text", r"[^\p{L}\p{Nl}\p{No}]+"), F.lower))
    return texts.select(*columns, F.explode(split).alias("word")).select(*(c for c in texts.columns if c in columns), F.xxhash64("word").alias("term"))


def term_counts(texts: DataFrame) -> tuple[DataFrame, int]:
    """In how many different texts each word occurs (term, n_term), and the number of different texts."""
    copies = texts.groupBy("text_hash").count().checkpoint()
    shared = texts.join(_small(copies.where("count > 1")), "text_hash", "left").select("text", (1 / F.coalesce("count", F.lit(1))).alias("share"))
    return words_of(shared, "share").groupBy("term").agg(F.sum("share").alias("n_term")), copies.count()


def revealing_terms(docs: DataFrame) -> DataFrame | None:
    """text_hash and term: the words that give a protected value away in each text, as hashes; None if there are none.

    The information that a word gives about a value is their pointwise mutual information over the
    corpus; the value's own information is that of its number of contexts. Copies of a text count
    once, a text counts once for each of its values, and so do texts where a value has equal contexts.

    Words are paired with the values of their own and the two neighbouring stretches of a text, so the
    pairs grow with a text's length and not with its square. Words that are too rare or too frequent to
    give any value away are left out before.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    values = texts.select("text_hash", F.explode(values_in(F.col("text"))).alias("value")).select("text_hash", "value.*").distinct().checkpoint()
    held = values.groupBy("text_hash", "entity").agg(F.min("context").alias("context"))
    recurring = held.groupBy("entity").agg(F.countDistinct("context").alias("n_entity")).where(F.col("n_entity") >= LEAST_CONTEXTS).checkpoint()
    most = recurring.agg(F.max("n_entity")).first()[0]
    if most is None:
        return None
    held = held.join(_small(recurring), "entity")
    places = values.select("text_hash", "entity", F.explode(F.array(*(F.col("stretch") + k for k in (-1, 0, 1)))).alias("stretch")).distinct()
    places = places.join(held, ["text_hash", "entity"]).checkpoint()

    counts, total = term_counts(texts)
    # n_both is n_entity at most, so a word in more texts than this can't tell DISCLOSED of any value's information.
    highest = total ** (1 - DISCLOSED) * most**DISCLOSED
    counts = counts.where(F.col("n_term").between(LEAST_CONTEXTS - 0.5, highest + 0.5)).checkpoint()
    holders = texts.join(_small(places.select("text_hash").distinct()), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    words = holders.select("text_hash", F.explode(terms_in(F.col("text"))).alias("word")).select("text_hash", "word.*").join(_small(counts), "term").checkpoint()
    pairs = words.join(places, ["text_hash", "stretch"])
    both = pairs.groupBy("entity", "n_entity", "term", "n_term").agg(F.countDistinct("context").alias("n_both")).where(F.col("n_both") >= LEAST_CONTEXTS)
    told = F.log(total * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    telling = both.where(told >= DISCLOSED * F.log(total / F.col("n_entity"))).where(told > 0)
    telling = telling.select("entity", "term", (F.col("n_both") >= ALONE * F.col("n_term")).alias("alone")).checkpoint()
    if telling.isEmpty():
        return None
    beside = pairs.join(_small(telling.where("not alone").select("entity", "term")), ["entity", "term"], "left_semi").select("text_hash", "term")
    anywhere = words_of(texts, "text_hash").join(_small(telling.where("alone").select("term").distinct()), "term", "left_semi").select("text_hash", "term")
    return beside.union(anywhere).distinct().checkpoint()


def with_spans(docs: DataFrame) -> DataFrame:
    """Each row of docs as ``row``, beside ``found``: the spans of its protected values and revealing words."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    revealing = revealing_terms(docs)
    if revealing is None:
        return rows.select("row", spans_in(F.col("row.text"), F.lit(None).cast("array<bigint>")).alias("found"))
    few = revealing.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    by_text = revealing.groupBy("text_hash").agg(F.collect_list("term").alias("terms"))
    return rows.join(F.broadcast(by_text) if few else by_text, "text_hash", "left").select("row", spans_in(F.col("row.text"), F.col("terms")).alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base and terms: the spans of protected values and of the words that reveal one.

    One row per input row. Spans count code points, ends are exclusive. Null and empty texts have no
    spans. A revealing word is reported at each of its places in a text that holds the value near it,
    and in all other texts too if it mostly occurs together with the value. Other columns are ignored.
    """
    return with_spans(docs.select("doc_id", "text")).select("row.doc_id", "found.*")


def joined_spans(spans: Column) -> Column:
    """kind:start:end of all spans by start and then kind, joined by commas."""
    kind = lambda s: F.array_position(F.lit(list(KINDS)), s["kind"])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], kind(s), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(docs: DataFrame) -> DataFrame:
    """Counts and spans of the personal data in each document, with a digest of the pattern matches."""
    found = find_personal_data(docs)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"), joined_spans(F.concat("base", "terms")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts, spans):
            text, parts, done = text.as_py(), [], 0
            for s in sorted(row.as_py() or [], key=lambda s: (s["start"], KINDS.index(s["kind"]))) if text else ():
                if s["start"] >= done:
                    parts += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
                done = max(done, s["end"])
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return mask(text, spans)


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in `text` masked; clean texts stay as they are."""
    text = masked(F.col("row.text"), F.concat("found.base", "found.terms")).alias("text")
    return with_spans(docs).select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document of the documents table."""
    return report(spark.read.parquet(f"{source_dir}/documents.parquet"))
