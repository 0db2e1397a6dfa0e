"""Text operators against plain Python versions, on small tables that hold odd rows. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from plain import archived, components, packed_pieces, personal_data_row, quality, revealing_words, url_verdict
from pyspark.sql import functions as F

from dimforge.llm import (
    decontamination, languages, near_duplicates, packing, personal_data, quality_rules, token_counts, toxicity, url_rules, web_archives,
)

DOC = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, n, words=400, letters="etaoinshr"):
    rng = random.Random(seed)
    known = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return [rng.choice(known) for _ in range(n)]


def edited(words, every):
    return [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(words)]


def odd_texts():
    long = prose(1, 30_000, 5000)
    return [None, "", " \t\n", "one", "One  two\nTHREE", "ÄÖ ß \U0001f600 ñ", "a b c d e " * 40, " ".join(long), " ".join(edited(long, 60)), "same text of five words", "same text of five words",
            "line one\nline one\n\nline two $$ <b>\n", "x" * 5000]


@pytest.fixture(scope="module")
def texts(spark):
    """Documents with a copied row, a column that clashes with the operators' own, and families of near copies."""
    rows = list(enumerate(odd_texts()))
    for family in range(6):
        base = prose(10 + family, 40 + 60 * family)
        rows += [(len(rows) + k, " ".join(edited(base, e))) for k, e in enumerate((10**6, 10**6, 60, 45, 12))]
    return rows, spark.createDataFrame([(*r, "x", "y") for r in rows], DOC + ", node string, start string").repartition(4)


def test_near_duplicates_equal_brute_force(texts):
    rows, docs = texts
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.link_documents(docs).collect()}
    assert found == components(rows)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in found.items() if i == c}


def test_large_families_are_linked_without_all_pairs(spark):
    base = prose(3, 120)
    rows = [(i, " ".join([*base, f"own{i}"])) for i in range(1500)] + [(2000 + i, "copy of one short line here") for i in range(1500)]
    found = near_duplicates.link_documents(spark.createDataFrame(rows, DOC))
    assert {(r["component_id"], r["count"]) for r in found.groupBy("component_id").count().collect()} == {(0, 1500), (2000, 1500)}


def test_blocks_are_dealt_out_once(spark):
    """Most blocks are shared by nobody; what counts them and what looks them up must not shuffle them twice."""
    sets = spark.createDataFrame([(1, [10, 20, 30]), (2, [20, 40]), (3, [20, 30]), (3, [50]), (3, [50]), (4, None)], "node long, blocks array<long>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many shared blocks
    try:
        buckets = near_duplicates.shared_buckets(sets)
        found = sorted(map(tuple, buckets.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [(20, 1, 3), (20, 2, 3), (20, 3, 3), (30, 1, 2), (30, 3, 2)]
    final = buckets._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 1 and final.count("- Exchange hashpartitioning") == 1, final


def test_token_counts_and_packing_equal_the_library(texts):
    from tokenizers import Tokenizer

    rows, docs = texts
    rows = [*rows, (900, "before <|endoftext|> after"), (901, "it's   12 o'clock \u00a0 \u2003x")]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(rows[-2:], DOC))
    library = Tokenizer.from_file(TOKENIZER)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    counted = {r["doc_id"]: tuple(r)[1:] for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    assert counted == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 512) for i, t in rows}
    pieces, sequences = {}, {}
    for r in packing.pack(docs, TOKENIZER).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for i, own in pieces.items():
        packed_pieces([*ids[i], 0], own)
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed)])[:-1].tolist()
        assert sum(n for _, n in placed) <= 1024


def test_first_fit_uses_the_leftmost_bin_with_room():
    lengths = np.random.default_rng(1).integers(1, 1025, 500)
    room, wanted = [], {}
    for k in np.argsort(-lengths, kind="stable"):
        at = next((i for i, r in enumerate(room) if r >= lengths[k]), len(room))
        room += [1024] * (at == len(room))
        wanted[k] = at, 1024 - room[at]
        room[at] -= lengths[k]
    bins, offsets = packing.first_fit(lengths, 1024)
    assert wanted == {k: (bins[k], offsets[k]) for k in range(500)}


# Invented addresses and numbers.
PERSONAL = ["mail a.b+c@ex-ample.co.uk, x@y and p@q@r.org", "1.2.3.4.5.6.7.8 or 256.1.1.1 or 010.0.0.255", "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (30) 1234-5678. +1 2", "ü\U0001f600 +49 30 12345678 me@home.net", "a@b.c@d.e 1.1.1.1"]


def test_personal_data_equals_the_patterns(spark, texts):
    rows = texts[0] + [(500 + i, t) for i, t in enumerate(PERSONAL)]
    found = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]) for r in personal_data.report(spark.createDataFrame(rows, DOC)).collect()}
    assert found == {i: personal_data_row(t) for i, t in rows}


def test_words_that_reveal_a_protected_value_are_masked_beside_it(spark):
    filler = [" ".join(prose(k, 30)) for k in range(200)]
    rows = [(i, f"{t} quarterback jersey {PERSONAL[5].split()[0][:5]} {t}" if i < 6 else t) for i, t in enumerate(filler)]
    docs = spark.createDataFrame([*rows, (None, None), (300, "")], DOC)
    out = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert "[TERM] [TERM] [EMAIL]" in out[0] and "quarterback" not in out[5]
    assert all(out[i] == t for i, t in rows[6:]) and out[None] is None and out[300] == ""


def test_revealing_words_equal_a_plain_count(spark):
    texts = [" ".join(prose(k, 700, 900)) for k in range(60)]  # with two invented addresses, each in texts of its own
    for k in range(12):
        cut = 40 + 300 * (k % 3)
        texts[k] = f"{texts[k][:cut]} {'me@home.net' if k % 2 else 'you@work.org'} {'Keeper' if k % 4 else 'Striker'} {texts[k][cut:]}"
    pairs = revealing_words(texts)
    told = {w for _, w in pairs}
    found = personal_data.revealing_terms(spark.createDataFrame([*enumerate(texts), (99, texts[0])], DOC)).select("term").distinct().collect()
    assert {"keeper", "striker"} <= told and {r["term"] for r in found} == {personal_data.term_hash(w) for w in told}


def test_revealing_words_are_masked_far_from_the_value_and_without_it(spark):
    filler = [" ".join(prose(k, 90, 20_000)) for k in range(400)]
    rows = [(i, f"{t} me@home.net {t} goalkeeper {t}" if i < 6 else t) for i, t in enumerate(filler)]  # an invented address
    rows += [(500, f"The Goalkeeper, {filler[7]}"), *((600 + k, f"{filler[0]} goalkeeper") for k in range(2)), *((700 + k, f"{filler[1]} goalkeeper") for k in [0] * 50)]
    out = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, DOC)).collect()}
    assert all("[EMAIL]" in out[i] and "[TERM]" in out[i] for i in range(6))
    assert out[500].startswith("The [TERM], ") and not any("goalkeeper" in t.lower() for t in out.values())


def test_quality_measures_equal_plain_counts(texts):
    rows, docs = texts
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in quality_rules.judge(docs).collect()}
    assert found == {i: quality(t) for i, t in rows}


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/x?y", "http://example.net/en", "http://net/", "http://a.org/fr/#x", "x://org?/fr/", "http://notexample.com/de/", "http://example.com/de/", "a://b://c.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    judged = url_rules.judge_urls(pages, spark.createDataFrame(url_rules.PAGE_RULES, "rule string, verdict string"))
    want = {i: url_verdict(u, url_rules.PAGE_RULES) for i, u in enumerate(urls)}
    assert {r["page_id"]: tuple(r)[1:] for r in judged.collect()} == {i: (*w[:3], w[3] or "allow") for i, w in want.items()}


def test_archives_round_trip_with_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    html = [None, "", "<p>ä</p>", "<p>ä</p>", inner, f"a{inner}b{inner}", "WARC/1.1\r\n", "x" * 100_000, "line\nline\r\n\r\n", inner]
    pages = spark.createDataFrame([(i, f"http://a/{i}", t, 1) for i, t in enumerate(html)], "page_id long, url string, html string, offset int")
    for parts in (1, 3):
        web_archives.write_archives(pages.repartition(parts), f"{tmp_path}/{parts}")
        found = web_archives.read_archives(spark, f"{tmp_path}/{parts}").collect()
        assert len(found) == len(html)
        assert {r["page_id"]: tuple(r)[1:] for r in found} == archived(list(enumerate(html)))


def test_benchmark_passages_are_found_anywhere(spark):
    items = [(i, " ".join(prose(50 + i, 20 + 7 * i))) for i in range(12)]
    filler = prose(99, 3000)
    docs = [(i, " ".join([*filler[: 37 * i], t.upper() if i % 2 else t, *filler[37 * i :]])) for i, t in items]
    docs += [(100, " ".join(filler)), (101, None), (102, ""), (103, " ".join([*filler * 30, items[3][1]]))]
    benchmark = spark.createDataFrame([*items, (None, "x"), (77, None), (78, "")], "item_id long, text string")
    table = spark.createDataFrame(docs, DOC).withColumn("item_id", F.lit("own"))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(table, benchmark).collect()}
    assert found == {(i, i) for i, _ in items} | {(103, 3)}
    assert {r["doc_id"] for r in decontamination.keep_clean(table, benchmark).collect()} == {100, 101, 102}


def similarity(a, b):
    """Weighted Jaccard similarity of the five-word runs of two lists of words."""
    x, y = (Counter(tuple(t[k : k + 5]) for k in range(len(t) - 4)) for t in (a, b))
    return (x & y).total() / (x | y).total()


def test_edited_passages_are_found_like_by_brute_force(spark):
    rng, items, docs, want = random.Random(4), [], [], set()
    for i in range(240):
        item = prose(1000 + i, rng.choice([10, 40, 59, 150]), 3000)
        copy, cut = list(item), rng.randint(0, len(item) // 6)
        at = rng.choice([0, len(item) - cut, rng.randint(0, len(item) - cut)])
        copy[at : at + cut] = [f"new{k}" for k in range(rng.choice([cut, cut, 0, cut + 1]))]
        text = [*prose(5000 + i, rng.choice([0, 3, 50])), *copy, *prose(7000 + i, rng.choice([0, 3, 50]))]
        windows = [text[max(0, k) : k + len(item)] for k in range(-len(item) + 5, len(text) - 4)]
        if max(similarity(item, w) for w in windows if len(w) > 4) >= 0.8:
            want.add((i, i))
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(text)))
    found = decontamination.contaminated(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string"))
    assert 100 < len(want) < 240 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_languages_of_held_out_tables(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], DOC)
    assert {r["lang_pred"] for r in languages.identify(odd, None).collect()} == {"und"}


def test_toxic_words_are_learned(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = prose(7, 60 + i % 90)
        rng.shuffle(words)
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["vilewordx", "vilewordy", "vilewordz"]))  # stand-ins for insults
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    found = [r for r in toxicity.rate(docs, model).collect() if r["doc_id"] >= 400]
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 == 0) for r in found]) > 0.95
    odd = toxicity.rate(spark.createDataFrame([(1, None), (1, ""), (None, "x " * 40_000)], DOC), model).collect()
    assert len(odd) == 3 and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.learn(docs, labels.limit(0)) is None


def test_rare_words_of_three_texts_are_known():
    frequent, rare = np.arange(1, 20_001, dtype=np.uint64), np.uint64(30_000)
    texts = [np.stack([np.append(frequent, rare) if k < 3 else frequent] * 3, axis=1) for k in range(6)]
    assert rare in toxicity.fit(texts, np.arange(6) < 3, epochs=0).reader.known


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC + ", lang string")
    for operator in (near_duplicates.link_documents, near_duplicates.keep_one, personal_data.report, personal_data.sanitise, quality_rules.judge, languages.keep_identified):
        assert operator(docs).count() == 0
    assert packing.pack(docs, TOKENIZER).count() == token_counts.count_tokens(docs, TOKENIZER).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(docs, items).count() == decontamination.keep_clean(docs, items).count() == 0
