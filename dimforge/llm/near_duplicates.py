"""Near-duplicate documents: an exact Jaccard join of word shingles through parity sketches.

If two sets differ in few shingles, so do their parity sketches, in which each shingle flips one
bit. A sketch is cut into more blocks than can differ at the wanted similarity, so similar sets
agree in whole blocks and meet there (the pigeonhole principle); nothing similar is lost. A dense
sketch then gives a lower bound of the difference, and the shingles themselves decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import checkpoint_dir
from dimforge.llm.bytewords import hashed_words, mix, shingles
from dimforge.llm.components import components

BAND = 1.6  # sizes in one band differ by this factor at most
SPARE = 1.25  # blocks per block that can differ; the emptiest blocks need not meet
BUCKET_PART = 1024
BROADCAST_ROWS = 1_000_000
SETS = "doc_id long, n_shingles long, node long, sketch binary, blocks array<long>"


def band_of(n: int) -> int:
    return int(math.log(n) / math.log(BAND) + 1e-9)


def block_keys(tokens: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Keys of the sketch blocks that a set must offer in a size band.

    tokens: the sorted shingle hashes. A block's key is the XOR of its tokens' hashes, which stands
    for the block's odd bits. Of `blocks` blocks at most `differ` are unlike those of a similar set,
    so by the prefix rule differ + 1 of them suffice if all sets choose by the same order: blocks
    with many tokens first, since these are shared by chance least.
    """
    most = BAND ** (band + 1)
    blocks = int(SPARE * (most * (100 - percent) / percent + 1)) + 1
    differ = len(tokens) * (100 - percent) // percent
    block = ((tokens >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    odd, count = np.bitwise_xor.reduceat(tokens, first), np.diff(np.append(first, len(tokens)))
    block = block[first]
    if len(first) <= differ:
        empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block)
        odd, count, block = np.append(odd, np.zeros(len(empty), np.uint64)), np.append(count, np.zeros(len(empty), np.int64)), np.append(block, empty)
    keys = mix(odd ^ mix(block + np.uint64((band + 1) << 40)))
    return keys[np.lexsort((keys, -count))[: differ + 1]]


def bit_sketch(tokens: np.ndarray) -> bytes:
    """Two parity bits per token, rounded up to a power of two; with fewer, flips that meet hide too much."""
    bits = 1 << min(20, max(6, (2 * len(tokens) - 1).bit_length()))
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def sketched(docs: DataFrame, percent: int) -> DataFrame:
    """Each document's shingle count, set fingerprint and sketches; copies within a task share one set of keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, sketches, keys = [], [], [], []
            for words in hashed_words(batch.column(1)):
                tokens = np.unique(shingles(words))
                n = len(tokens)
                node = int(mix(np.array([np.bitwise_xor.reduce(mix(tokens)) + np.uint64(n)], np.uint64)).view(np.int64)[0]) if n else None
                sizes.append(n)
                nodes.append(node)
                if not n or node in seen:
                    sketches.append(None)
                    keys.append(None)
                    continue
                seen.add(node)
                band = band_of(n)
                bands = [band, band + 1] if n * 100 >= percent * BAND ** (band + 1) * 0.999 else [band]
                sketches.append(bit_sketch(tokens))
                keys.append(np.concatenate([block_keys(tokens, b, percent) for b in bands]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "sketch", "blocks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SETS)


def may_match(a: int, n_a: int, bits_a: int, b: int, n_b: int, bits_b: int, percent: int) -> bool:
    """False only if the sets' sizes or the distance of their sketches rule the similarity out."""
    if 100 * min(n_a, n_b) < percent * max(n_a, n_b):
        return False
    while bits_a > bits_b:
        bits_a //= 2
        a = (a >> bits_a) ^ (a & ((1 << bits_a) - 1))
    while bits_b > bits_a:
        bits_b //= 2
        b = (b >> bits_b) ^ (b & ((1 << bits_b) - 1))
    return (a ^ b).bit_count() * (100 + percent) <= (n_a + n_b) * (100 - percent)


def shared_buckets(sets: DataFrame) -> DataFrame:
    """key, node and number of members of each bucket that holds different sets.

    Most blocks are shared by nobody, so they make up nearly all of the data. They are dealt out once, and
    both the counting and the join with the counts read them there. A large bucket streams past the join
    and is never held together; it has one row per document at most, of the many that each document offers.
    """
    offers = sets.select(F.explode("blocks").alias("key"), "node").where("key is not null").repartition("key")
    counts = offers.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("low"), F.max("node").alias("high"))
    return offers.join(counts.where("low <> high").select("key", "members"), "key")


def nearest_hubs(buckets: DataFrame) -> DataFrame:
    """One promising pair (a, b) per node: the node and the hub with which it shares most blocks.

    A bucket's hub is the member whose buckets are largest, in a family of copies their original.
    """
    weights = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = buckets.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    pairs = buckets.join(hubs, "key").select("node", "hub").where("node <> hub")
    shared = pairs.groupBy("node", "hub").count().groupBy("node").agg(F.max(F.struct("count", "hub"))["hub"].alias("b"))
    return shared.select(F.col("node").alias("a"), "b")


def open_pairs(buckets: DataFrame, profiles: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a bucket, aren't connected yet and pass the sketch bound.

    Buckets where all members are connected are left out. Large buckets are split: each pair of parts
    is a group of its own, so a task holds at most two parts of about BUCKET_PART members.
    """
    label = F.coalesce("root", "node")
    open_ = buckets.join(roots, "node", "left").withColumn("root", label)
    apart = open_.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key").checkpoint()
    open_ = open_.join(_small(apart), "key", "left_semi")
    parts = F.ceil(F.col("members") / BUCKET_PART).cast("int")
    open_ = open_.select("key", "node", "root", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), parts.alias("parts")).distinct()
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    open_ = open_.select("key", "node", "root", "part", other.alias("other"))
    open_ = open_.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "root")
    rows = open_.join(profiles.select("node", "n_shingles", "sketch"), "node")
    rows = rows.select("key", "low", "high", "part", "node", "root", "n_shingles", "sketch").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members, found = None, [], set()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 2, ["a", "b"])
            found.clear()
            return batch

        for batch in batches:
            for *key, part, node, root, n, sketch in zip(*(c.to_pylist() for c in batch.columns)):
                if key != group:
                    group, members = key, []
                bits, value = 8 * len(sketch), int.from_bytes(sketch, "little")
                for part_b, node_b, root_b, n_b, value_b, bits_b in members:
                    if root != root_b and (part != part_b or key[1] == key[2]) and may_match(value, n, bits, value_b, n_b, bits_b, percent):
                        found.add((min(node, node_b), max(node, node_b)))
                members.append((part, node, root, n, value, bits))
                if len(found) > 100_000:
                    yield out()
        yield out()

    return rows.mapInArrow(compare, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets reach the similarity, from the texts of the documents concerned."""
    pairs = pairs.checkpoint()
    nodes = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    wanted = profiles.join(nodes, "node").select("node", F.col("first_id").alias("doc_id")).checkpoint()
    wanted = _small(wanted)

    @F.arrow_udf("binary")
    def token_set(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(shingles(w)).tobytes() for w in hashed_words(texts)], pa.binary())

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        def check(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = int(np.isin(x, y, assume_unique=True, kind="sort").sum())
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pa.array([check(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())

    sets = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("node", token_set("text").alias("tokens"))
    sets = sets.dropDuplicates(["node"])  # dealt out by node, as both joins below need it, so Spark shuffles it once
    left, right = (sets.select(F.col("node").alias(c), F.col("tokens").alias(f"tokens_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("tokens_a", "tokens_b")).select("a", "b")


def link_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Documents are linked if the Jaccard similarity of their sets of five-word shingles is `percent`
    or more; component_id is the smallest doc_id reachable over links. A text of one to four words has
    one shingle, of all its words. Null, empty and blank texts have none, are linked with nothing and
    keep their own id. Rows repeated under one doc_id should have one text. Other columns are ignored.

    Equal sets become one node first, so copies never meet in pairs. Each node is then compared with
    its nearest hub, which joins most families; only pairs that remain unconnected are compared in full.
    """
    checkpoint_dir(docs.sparkSession)
    sets = sketched(docs, percent).checkpoint()
    profiles = sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch", ignorenulls=True).alias("sketch"))
    buckets = shared_buckets(sets).checkpoint()
    links = verified(nearest_hubs(buckets), docs, profiles, percent).checkpoint()
    pairs = open_pairs(buckets, profiles, components(links), percent)
    links = links.union(verified(pairs, docs, profiles, percent)).checkpoint()
    joined = components(links).join(profiles.select("node", "first_id"), "node")
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    least = joined.join(least, "root").select("node", "component_id")
    firsts = profiles.select("node", "first_id").join(least, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", "node").join(firsts, "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; columns as they are.

    Of rows that repeat a doc_id, one stays. Rows without doc_id stay, as nothing can name them.
    """
    found = link_documents(docs, percent).select("doc_id", "component_id").checkpoint()
    surplus = _small(found.where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    repeated = _small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return link_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
