"""How two tokenizers cut the same texts, and how often their tokens end together over a whole corpus.

The corpus statistics are kept inverted: each pair of tokens has bitmaps of the documents that link
it. Bit k of a document's number of links stands in the k-th bitmap, its multiplicity plane, so the
bitmaps united tell the pair's documents, and their sizes, weighted by 2^k, its links. Read once
more, the same bitmaps carry the pair's scores back to its documents.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import ArrayType, BinaryType

from dimforge.context import checkpoint_dir
from dimforge.llm.marked_words import MARKER, PieceModel, WordTable
from dimforge.llm.packing import encoder
from dimforge.llm.vocabulary import read_vocabulary

#: Both tokenizers start anew at a blank after a character that isn't white space.
WORD_START = re.compile(r"(?<=\S) ")
WORD = re.compile(r"\s++(?:\S++(?:[^\S ]\s*+)?+)*+")
#: Documents share a set of bitmaps in runs of 2^BLOCK_BITS, and so many links are inverted at once.
BLOCK_BITS, LINKS_AT_ONCE = 14, 500_000
#: A pair of tokens is one number: the first tokenizer's id, and the second's in the last bits.
PAIR_BITS = 20
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "row", "pair", "block")


class TokenisedWords(WordTable):
    """The ids that either tokenizer gives a marked word, as 32-bit numbers; None if they don't spell the word."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        super().__init__()
        vocabulary = read_vocabulary(byte_file)
        self.encoding, self.model = encoder(vocabulary), PieceModel(piece_file)
        self.pieces = [self.spelled(i) for i in range(self.model.model.get_piece_size())]
        self.byte_lengths = np.zeros(max(vocabulary.ids.values()) + 1, np.int64)
        self.byte_lengths[list(vocabulary.ids.values())] = [len(token) for token in vocabulary.ids]
        self.piece_lengths = np.array([len(piece) for piece in self.pieces])
        names = [[f"{i}{after}" for i in range(n)] for n, after in ((len(self.byte_lengths), ","), (len(self.byte_lengths), "|"), (len(self.pieces), ","), (len(self.pieces), ";"))]
        #: Each id of either tokenizer as text, with the sign that follows it within and at the end of a group.
        self.names = list(chain.from_iterable(names))
        self.first_name = np.cumsum([0, *map(len, names)])

    def spelled(self, piece: int) -> bytes:
        name = self.model.model.id_to_piece(piece)
        return bytes([int(name[3:5], 16)]) if self.model.model.is_byte(piece) else name.replace(MARKER, " ").encode()

    def solve(self, words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        found = self.model.ids(words)
        spell = lambda ids: b"".join(map(self.pieces.__getitem__, ids))
        all_spelled = spell(chain.from_iterable(found)) == "".join(words).encode()
        for word, a, b in zip(words, map(self.encoding.encode_ordinary, words), found):
            yield (array("i", a).tobytes(), array("i", b).tobytes()) if all_spelled or spell(b) == word.encode() else None

    def aligned(self, a: list[bytes], b: list[bytes]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """n_a, n_b, n_groups, groups and links of texts, from the ids that either tokenizer gives them.

        The texts are laid end to end, so that one comparison of all tokens' ends finds all groups.
        """
        (cuts_a, a), (cuts_b, b) = ((np.cumsum([0, *(len(t) // 4 for t in ids)]), np.frombuffer(b"".join(ids), np.int32).astype(np.int64)) for ids in (a, b))
        ends_a, ends_b = np.cumsum(self.byte_lengths[a]), np.cumsum(self.piece_lengths[b])
        meets = np.searchsorted(ends_b, ends_a)
        closes_a = ends_b[meets] == ends_a
        last_a, last_b = np.flatnonzero(closes_a), meets[closes_a]
        closes_b = np.zeros(len(b), bool)
        closes_b[last_b] = True
        links = a[last_a] << PAIR_BITS | b[last_b]
        groups = np.searchsorted(last_a, cuts_a)
        before_a, before_b = np.append(0, last_a + 1), np.append(0, last_b + 1)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before_b[np.cumsum(closes_a) - closes_a]] = a + self.first_name[closes_a.astype(int)]
        names[np.arange(len(b)) + before_a[1 + np.cumsum(closes_b) - closes_b]] = b + self.first_name[2 + closes_b]
        for k in range(len(cuts_a) - 1):
            text = "".join(map(self.names.__getitem__, names[cuts_a[k] + cuts_b[k] : cuts_a[k + 1] + cuts_b[k + 1]].tolist()))
            yield cuts_a[k + 1] - cuts_a[k], cuts_b[k + 1] - cuts_b[k], groups[k + 1] - groups[k], text[:-1], links[groups[k] : groups[k + 1]]


    def of_column(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """For each text in order, n_a, n_b, n_groups, groups and links, in lists that stay small."""
        waiting: dict[int, tuple[np.ndarray, list[str], list[np.ndarray]]] = {}
        unlike, done = set(), 0
        for run in chain(self.of_texts(texts, WORD_START, WORD), [[(len(texts), [])]]):
            found = []
            for row in range(done, run[0][0]):  # a run's first text can have begun in the run before
                numbers, groups, links = waiting.pop(row, None) or (np.zeros(3, np.int64), [], [])
                found.append((*numbers.tolist(), ";".join(groups), np.concatenate([np.zeros(0, np.int64), *links])))
            done = run[0][0]
            yield found
            unlike.update(row for row, results in run if None in results)
            waiting.update((row, None) for row in unlike if row >= done)
            spelled = [(row, results) for row, results in run if results and row not in unlike]
            ids = [[b"".join(side) for side in zip(*results)] for _, results in spelled]
            for (row, _), (*numbers, named, pairs) in zip(spelled, self.aligned(*zip(*ids)) if ids else ()):
                sums, groups, links = waiting.setdefault(row, (np.zeros(3, np.int64), [], []))
                sums += numbers
                groups.append(named)
                links.append(pairs)


def packed(places: np.ndarray) -> bytes:
    """A bitmap of ascending places: as 16-bit places while that is shorter, else as bits with two bytes in front."""
    if len(places) * 16 <= 1 << BLOCK_BITS:
        return places.astype(np.uint16).tobytes()
    bits = np.zeros(1 << BLOCK_BITS, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes() + b"\1"


def unpacked(bitmap: bytes) -> np.ndarray:
    """The ascending places of a packed bitmap."""
    if len(bitmap) % 2:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, len(bitmap) - 1)))
    return np.frombuffer(bitmap, np.uint16).astype(np.int64)


def inverted(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The different pairs in ascending order, each with the bitmaps of its places by multiplicity plane."""
    links, often = np.unique(pairs << BLOCK_BITS | places, return_counts=True)
    pair = links >> BLOCK_BITS
    different = pair[np.append(True, pair[1:] != pair[:-1])]
    bitmaps: list[list[bytes]] = [[] for _ in different]
    for plane in range(int(often.max()).bit_length()):
        held = links[often >> plane & 1 == 1]
        first, last = (np.searchsorted(held >> BLOCK_BITS, different, side) for side in ("left", "right"))
        held &= (1 << BLOCK_BITS) - 1
        some = np.flatnonzero(last > first)
        for k, a, b in zip(some.tolist(), first[some].tolist(), last[some].tolist()):
            bitmaps[k] += [b""] * (plane - len(bitmaps[k]))
            bitmaps[k].append(packed(held[a:b]))
    return different, bitmaps


class Inverter:
    """Collects links and turns them into rows of pair, block and bitmaps whenever there are LINKS_AT_ONCE."""

    def __init__(self) -> None:
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, row: int, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[list[bytes]]]]:
        for at in range(0, len(pairs), LINKS_AT_ONCE):
            part = pairs[at : at + LINKS_AT_ONCE]
            self.waiting.append((part, np.full(len(part), row)))
            self.size += len(part)
            if self.size >= LINKS_AT_ONCE:
                yield from self.flush()

    def flush(self) -> Iterator[tuple[int, np.ndarray, list[list[bytes]]]]:
        if self.waiting:
            pairs, places = (np.concatenate(c) for c in zip(*self.waiting))
            self.waiting, self.size = [], 0
            edges = [0, *(np.flatnonzero(np.diff(places >> BLOCK_BITS)) + 1).tolist(), len(places)]
            for a, b in zip(edges, edges[1:]):
                yield int(places[a] >> BLOCK_BITS), *inverted(pairs[a:b], places[a:b] & ((1 << BLOCK_BITS) - 1))


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How two tokenizers agree on each document, and where each pair of their tokens is linked.

    Rows with a `row`, one for each input row: doc_id, n_a, n_b, n_groups, n_links and groups, the runs of
    tokens between places where both tokenizers' tokens end, as `a1,a2|b1;a3|b2,b3`. The tokens that end
    a group are linked. Null and empty texts, and texts that either tokenizer's tokens don't spell, have
    no tokens. Texts are read whole with a blank in front; other columns are ignored.

    Rows with a `pair`: the bitmaps of the documents that link it, within a `block` of rows. A pair can
    have several of them for a block, each for other documents.
    """
    schema = docs.select("doc_id").schema
    for name in NUMBERS:
        schema.add(name, "long")
    schema.add("groups", "string").add("bitmaps", ArrayType(BinaryType()))

    def batch_of(columns: dict[str, pa.Array], n: int, ids: pa.DataType) -> pa.RecordBatch:
        kinds = [ids, *[pa.int64()] * len(NUMBERS), pa.string(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in zip(schema.names, kinds)], schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, inverter, ids = TokenisedWords(byte_file, piece_file), Inverter(), pa.int64()

        def pair_rows(found: Iterator[tuple[int, np.ndarray, list[list[bytes]]]]) -> Iterator[pa.RecordBatch]:
            for block, pairs, bitmaps in found:
                n = len(pairs)
                yield batch_of({"pair": pa.array(pairs), "block": pa.array(np.full(n, block)), "bitmaps": pa.array(bitmaps, pa.list_(pa.binary()))}, n, ids)

        for batch in batches:
            at, ids = 0, batch.column(0).type
            for found in filter(None, table.of_column(batch.column(1))):
                n_a, n_b, n_groups, groups, links = zip(*found)
                places = batch.column(2)[at : at + len(found)]
                numbers = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": [*map(len, links)]}
                columns = {name: pa.array(c, pa.int64()) for name, c in numbers.items()}
                yield batch_of(columns | {"doc_id": batch.column(0)[at : at + len(found)], "row": places, "groups": pa.array(groups, pa.string())}, len(found), ids)
                for place, pairs in zip(places.to_pylist(), links):
                    yield from pair_rows(inverter.add(place, pairs))
                at += len(found)
        yield from pair_rows(inverter.flush())

    return docs.select("doc_id", "text", F.monotonically_increasing_id()).mapInArrow(align, schema)


def counts_in(bitmaps: Column) -> Column:
    """A struct of n_documents and n_links for a pair's bitmaps."""

    @F.arrow_udf("n_documents long, n_links long")
    def count(column: pa.Array) -> pa.Array:
        documents, links = [], []
        for planes in column.to_pylist():
            places = [unpacked(plane) for plane in planes]
            links.append(sum(len(p) << k for k, p in enumerate(places)))
            united = np.zeros(1 << BLOCK_BITS if len(places) > 1 else 0, bool)
            for p in places if len(places) > 1 else ():
                united[p] = True
            documents.append(int(united.sum()) if len(places) > 1 else len(places[0]))
        return pa.StructArray.from_arrays([pa.array(documents, pa.int64()), pa.array(links, pa.int64())], ["n_documents", "n_links"])

    return count(bitmaps)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """pair, n_documents, n_links, and best: whether no other pair of its second token has more links."""
    counted = bitmaps.select("pair", counts_in(F.col("bitmaps")).alias("n")).groupBy("pair").agg(
        F.sum("n.n_documents").alias("n_documents"), F.sum("n.n_links").alias("n_links"))
    token = F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1)  # a window over it holds at most the first vocabulary
    return counted.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy(token)))


def link_scores(bitmaps: DataFrame, counts: DataFrame) -> DataFrame:
    """row, n_best and count_sum of each document with links, as its pairs' bitmaps tell."""
    scored = bitmaps.join(counts.select("pair", "n_links", "best"), "pair").select("block", "n_links", "best", "bitmaps")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, np.zeros((3, 1 << BLOCK_BITS), np.int64)

        def out() -> pa.RecordBatch:
            places = np.flatnonzero(total[0])
            columns = [(at << BLOCK_BITS) + places, total[1][places], total[2][places]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "n_best", "count_sum"])

        for batch in batches:
            for block, count, best, planes in zip(*(c.to_pylist() for c in batch.columns)):
                if block != at:
                    if at is not None:
                        yield out()
                    at, total[:] = block, 0
                for k, plane in enumerate(planes):
                    places = unpacked(plane)
                    total[0][places] = 1
                    total[1][places] += best << k
                    total[2][places] += count << k
        if at is not None:
            yield out()

    dealt = scored.repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(add_up, "row long, n_best long, count_sum long")


def score_documents(aligned: DataFrame) -> DataFrame:
    """The rows of aligned documents with n_best and count_sum, from the pairs' bitmaps beside them.

    A pair's count is the number of links in all documents that hold it. n_best counts a document's links
    whose pair has the most links of all pairs with its second token, ties included; count_sum adds up
    the counts over its links. Repeated documents count each. Without links, both are 0. The aligned rows
    are stored once, in the checkpoint folder.
    """
    folder = f"{checkpoint_dir(aligned.sparkSession)}/aligned-{uuid.uuid4().hex}"
    aligned.write.parquet(folder)
    stored = aligned.sparkSession.read.schema(aligned.schema).parquet(folder)
    bitmaps = stored.where("pair is not null").select("pair", "block", "bitmaps")
    scores = link_scores(bitmaps, pair_counts(bitmaps))
    found = stored.where("pair is null").drop("pair", "block", "bitmaps").join(scores, "row", "left").drop("row")
    return found.fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer agree on each document, and on its pairs corpus-wide."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    aligned = align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = score_documents(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
