"""Short benchmark items, long labelled texts, unlearned languages, repeated ids and hosts of many parts. All texts are made up."""

import os
import time

from dimforge.llm import decontamination, languages, packing, toxicity, url_rules

DOC = "doc_id long, text string"


def test_short_benchmark_items_are_found_as_whole_word_sequences(spark):
    items = spark.createDataFrame([(1, "Quick green foxes dig deep holes"), (2, "blue Zebra"), (3, "!?"), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(0, "they say quick green foxes dig deep holes at night"), (1, "a blue, zebra."), (2, "zebra blue"), (3, "blue zebras"),
                                  (4, "quick green foxes dig"), (5, "blue"), (6, "zebra")], DOC).coalesce(1)
    assert {tuple(r)[:2] for r in decontamination.contaminated(docs, items).collect()} == {(0, 1), (1, 2)}
    assert {r["doc_id"] for r in decontamination.keep_clean(docs, items).collect()} == {2, 3, 4, 5, 6}


def test_long_labelled_texts_are_learned_from(spark):
    clean = "calm river stones under green hills near town "
    rows = [(i, clean * 180 + ("grimble snark " * 5 if i % 2 else "") + clean * 10) for i in range(400)]
    docs = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert {r["doc_id"] for r in toxicity.rate(docs, model).where("predicted = 1").collect()} == {i for i, _ in rows if i % 2}


def test_texts_in_no_learned_language_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = [(-1, "Це речення українською мовою, якої модель ніколи не бачив.", None), (-2, "xqzj wkvbq zzkx qwrt pplk jjjh vvbn mmqx xcvb", "en"),
               (-3, "12 34", "en"), (-4, None, "en")]
    kept = languages.keep_identified(docs.union(spark.createDataFrame(foreign, docs.schema))).select("doc_id").collect()
    assert min(r["doc_id"] for r in kept) >= 0
    assert len(kept) >= 0.99 * docs.count()


def test_much_repeated_ids_are_packed_in_several_groups(spark):
    docs = spark.range(20_000).selectExpr("if(id % 2 = 0, 7, null) as doc_id", "'one two' as text")
    placed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert len(placed) == 20_000
    assert len({r["sequence_id"] >> 33 for r in placed}) == 5
    assert len({(r["sequence_id"], r["offset"]) for r in placed}) == 20_000


def test_hosts_of_very_many_parts(spark):
    host = "a." * 16_000 + "example.net"
    rows = [(1, f"http://{host}/en/x"), (2, f"http://{host}/de"), (3, "http://net/"), (4, "http://example.net./en/")]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    began = time.monotonic()
    found = {r["page_id"]: r["rule"] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found == {1: "example.net/en/", 2: "net/", 3: "net/", 4: None}
    assert time.monotonic() - began < 30
