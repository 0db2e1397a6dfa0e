"""Whitening, token alignment and piece encoding against plain versions. All texts and vectors are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dimforge.llm import sentence_pieces, token_alignment, whitening
from dimforge.llm.vocabulary import read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
MODEL = sentencepiece.SentencePieceProcessor(model_file=PIECES)


def texts():
    rng = random.Random(5)
    words = ["tree", "don't", "12,5", "Größe", "naïve\n", "\t", "x\n\n ", "日本語", "<|endoftext|>", "</s>", " ", "　z", "é", "\U0001f600", "  ", "a\u0000b"]
    mixed = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", "  ", "a ", " a", "\n", "a \nb", "\n  a", "marked▁word", "x" * 3000, " ".join(mixed) * 30, *mixed, mixed[0], mixed[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(texts())) + [(None, "no id"), (3, "repeated id")]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, groups string, row int").repartition(3)


def test_pieces_equal_the_library(docs):
    rows, table = docs
    found = Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in sentence_pieces.encode_documents(table, PIECES).collect())
    ids = [(i, MODEL.encode(t or "", add_eos=True)) for i, t in rows]
    assert found == Counter((i, tuple(own), MODEL.decode(own)) for i, own in ids)


def test_long_texts_are_read_in_parts(docs, monkeypatch):
    from dimforge.llm import marked_words

    monkeypatch.setattr(marked_words, "PART", 50)
    text = " ".join(t for t in texts() if t and len(t) < 2000)
    parts = list(marked_words.parts(" " + text, sentence_pieces.WORD_START))
    assert len(parts) > 20 and "".join(parts) == " " + text
    table = sentence_pieces.SegmentedWords(marked_words.PieceModel(PIECES))
    import pyarrow as pa

    found = [ids for run in table.of_texts(pa.array([text]), sentence_pieces.WORD_START, marked_words.MARKED) for _, results in run for ids, _ in results]
    assert np.frombuffer(b"".join(found), np.int32).tolist() == MODEL.encode(text)


def alignment(text, library, spelled, pieces):
    """Groups and linked pairs of one text, token by token."""
    full = f" {text or ''}".encode()
    a, b = library.encode(full.decode(), add_special_tokens=False).ids, MODEL.encode(text or "")
    if not text or b"".join(spelled[i] for i in a) != full or b"".join(pieces[i] for i in b) != full:
        return 0, 0, [], []
    ends = [dict(zip(np.cumsum([len(kind[i]) for i in ids]).tolist(), range(1, len(ids) + 1))) for ids, kind in ((a, spelled), (b, pieces))]
    groups, links, x, y = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        u, v = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[x:u])) + "|" + ",".join(map(str, b[y:v])))
        links.append((a[u - 1], b[v - 1]))
        x, y = u, v
    return len(a), len(b), groups, links


def test_alignment_equals_token_by_token_comparison(docs, monkeypatch):
    rows, table = docs
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    vocabulary = read_vocabulary(BYTES)
    spelled = {i: token for token, i in vocabulary.ids.items()}
    names = map(MODEL.id_to_piece, range(MODEL.get_piece_size()))
    pieces = [bytes([int(n[3:5], 16)]) if MODEL.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    plain = [(i, *alignment(t, library, spelled, pieces)) for i, t in rows]
    count = Counter(pair for *_, links in plain for pair in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    wanted = Counter((i, a, b, len(groups), len(links), ";".join(groups), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links))
                     for i, a, b, groups, links in plain)
    aligned = token_alignment.align_documents(table, BYTES, PIECES)
    found = token_alignment.score_documents(aligned)
    assert Counter(map(tuple, found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect())) == wanted
    pairs = {r["pair"]: (r["n_documents"], r["n_links"]) for r in token_alignment.pair_counts(aligned.where("pair is not null")).collect()}
    held = Counter(pair for *_, links in plain for pair in set(links))
    assert pairs == {a << token_alignment.PAIR_BITS | b: (held[a, b], n) for (a, b), n in count.items()}


@pytest.mark.parametrize("places", [[], [0], [5, 16383], list(range(0, 16384, 3)), list(range(16384))])
def test_bitmaps_come_back(places):
    assert token_alignment.unpacked(token_alignment.packed(np.array(places, np.int64))).tolist() == places


def test_an_empty_table_gives_no_row(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_documents(token_alignment.align_documents(empty, BYTES, PIECES)).isEmpty()
    assert sentence_pieces.encode_documents(empty, PIECES).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(vectors, whitening.fit(vectors.select("embedding"))).isEmpty()


def turned(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("matrix", [turned([5.0, 3, 2, 1]), turned([4.0, 4, 4, 1, 1]), turned(10.0 ** -np.arange(10)), np.eye(6), np.zeros((3, 3)),
                                    np.diag([1.0, 2, 3]), turned(np.linspace(1, 1.01, 40)), np.array([[7.0]])])
def test_spectrum_equals_the_library(matrix):
    values, vectors = whitening.spectrum(matrix)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size, rtol=0)


def test_whitening_equals_plain_numpy(spark):
    rng = np.random.default_rng(2)
    made = (rng.standard_normal((300, 6)) @ np.diag([3.0, 2, 1, 0.5, 0.2, 0]) @ np.linalg.qr(rng.standard_normal((6, 6)))[0]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(300, made[0].tolist()), (None, made[1].tolist())]
    odd = [(400, None), (401, [None] + [1.0] * 5), (402, [float("inf")] * 6), (403, [float("nan")] * 6), (404, [1.0, 2.0]), (405, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, deviation string").repartition(4)
    model = whitening.fit(table.select("embedding"))
    x = np.floor(64 * np.array([v for _, v in rows], np.float64)).astype(np.int64) + 1_000_000
    assert model.count == 302 and model.sums.tolist() == x.sum(axis=0).tolist() and model.error < 1e-9
    covariance = np.cov((x - x.mean(axis=0)).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    wanted = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    found = {r["vec_id"]: r for r in whitening.whiten(table, model).collect()}
    assert found.keys() == {i for i, _ in rows}
    for (i, _), row, away in zip(rows, wanted, ((302 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()):
        assert found[i]["deviation"] == away
        assert np.allclose(np.abs(found[i]["whitened"]), np.abs(row), atol=1e-8)
