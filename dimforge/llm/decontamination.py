"""Benchmark passages inside documents, found by word runs that every close enough copy must share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.bytewords import LETTERS_DIGITS, hashed_words, shingles

#: Words in a run; shorter items are looked up as whole word sequences.
RUN = 5
CHUNK = 1 << 16
ITEMS_AT_ONCE = 20_000
SIEVE_BITS = 20


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the runs of letters and digits of each text, in lower case."""
    return hashed_words(pc.utf8_lower(texts), LETTERS_DIGITS)


class PassageIndex:
    """Benchmark items, filed under some of their five-word shingles.

    A window that is `percent` alike has at least that share of the item's shingles. So each item is
    filed under shingles that make up more than the rest of it: a window without any of them can't
    be alike enough, however it was edited. Those that the fewest items share are taken.
    """

    def __init__(self, items: Iterable[tuple[int, str]], percent: int = 80) -> None:
        rows = [(i, t) for i, t in items if i is not None and t]
        self.ids, self.percent = [i for i, _ in rows], percent
        self.words = list(words_of(pa.array([t for _, t in rows], pa.string())))
        self.counts = [Counter(shingles(w).tolist()) if len(w) >= RUN else Counter() for w in self.words]
        shared = Counter(s for own in self.counts for s in own)
        filed: list[tuple[int, int]] = []
        for item, own in enumerate(self.counts):
            spare = own.total() * (100 - percent)
            for shingle in sorted(own, key=lambda s: (shared[s], s)):
                if spare < 0:
                    break
                filed.append((shingle, item))
                spare -= 100 * own[shingle]
        filed.sort()
        self.keys, self.items = np.array([s for s, _ in filed], np.uint64), np.array([i for _, i in filed], np.int64)
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.keys >> np.uint64(64 - SIEVE_BITS)] = True
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, words in enumerate(self.words):
            if 0 < len(words) < RUN:
                self.short.setdefault(len(words), {}).setdefault(int(shingles(words, len(words))[0]), []).append(item)
        self.longest = max((len(w) for w in self.words), default=0)

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each item that has filed shingles among the runs, with their places in ascending order."""
        places = np.flatnonzero(self.sieve[runs >> np.uint64(64 - SIEVE_BITS)])
        first, last = (np.searchsorted(self.keys, runs[places], side) for side in ("left", "right"))
        count = last - first
        place = np.repeat(places, count)
        item = self.items[np.repeat(first, count) + np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)]
        order = np.argsort(item, kind="stable")
        items, starts = np.unique(item[order], return_index=True)
        yield from zip(items.tolist(), np.split(place[order], starts[1:]))

    def matches(self, words: np.ndarray, edges: np.ndarray) -> dict[tuple[int, int], float]:
        """(text, item) -> best similarity in percent, for texts that stand in words between the edges.

        Edges outside the words say that the text goes on there.
        """
        best: dict[tuple[int, int], float] = {}
        runs = shingles(words) if len(words) >= RUN else words[:0]
        for size, wanted in self.short.items():
            found = shingles(words, size) if len(words) >= size else words[:0]
            for place in np.flatnonzero(np.isin(found, np.array(list(wanted), np.uint64))).tolist():
                at = int(np.searchsorted(edges, place, "right")) - 1
                if place + size <= edges[at + 1]:
                    best.update({(at, item): 100.0 for item in wanted[int(found[place])]})
        for item, places in self.candidates(runs):
            own = self.counts[item]
            size = own.total()
            text = np.searchsorted(edges, places, "right") - 1
            for group in np.split(places, np.flatnonzero((np.diff(places) >= size) | (np.diff(text) > 0)) + 1):
                at = int(np.searchsorted(edges, group[0], "right")) - 1
                begin, end = int(edges[at]), int(edges[at + 1]) - 4
                low, high = max(int(group[0]) - size + 1, begin, 0), min(int(group[-1]) + size, end, len(runs))
                if low < high:
                    same = best_window(own, runs[low:high], low == begin, high == end)
                    if same >= self.percent:
                        best[at, item] = max(same, best.get((at, item), 0))
        return best

    def search(self, texts: pa.Array) -> Iterator[list[tuple[int, float]]]:
        """For each text, the items found in it with their similarity."""
        waiting: list[np.ndarray] = []

        def flush() -> Iterator[list[tuple[int, float]]]:
            if not waiting:
                return
            found: list[list[tuple[int, float]]] = [[] for _ in waiting]
            for (text, item), same in sorted(self.matches(np.concatenate(waiting), np.cumsum([0, *map(len, waiting)])).items()):
                found[text].append((self.ids[item], same))
            waiting.clear()
            yield from found

        size = 0
        for words in words_of(texts):
            if len(words) > CHUNK:
                yield from flush()
                size, best = 0, {}
                for at in range(0, len(words), CHUNK):
                    part = words[at : at + CHUNK + self.longest]
                    edges = np.array([-1 if at else 0, len(part) + (at + len(part) < len(words))])
                    for (_, item), same in self.matches(part, edges).items():
                        best[item] = max(same, best.get(item, 0))
                yield [(self.ids[item], same) for item, same in sorted(best.items())]
                continue
            if size + len(words) > CHUNK:
                yield from flush()
                size = 0
            waiting.append(words)
            size += len(words)
        yield from flush()


def best_window(own: Counter, runs: np.ndarray, begins: bool, ends: bool) -> float:
    """The largest weighted Jaccard similarity in percent of an item's shingles and those of a window of runs.

    Windows have as many shingles as the item, or fewer where the text begins or ends with the runs. A
    shingle that the item has n times counts for a window while it is among the first n of its kind in there.
    """
    size, n = own.total(), len(runs)
    steps = np.zeros(n + size + 1, np.int64)  # by the window's start, from 1 - size on
    seen: dict[int, list[int]] = {}
    for place, shingle in enumerate(runs.tolist()):
        if often := own.get(shingle):
            before = seen.setdefault(shingle, [])
            after = before[-often] + 1 if len(before) >= often else 1 - size
            steps[max(after, place - size + 1) + size - 1] += 1
            steps[place + size] -= 1
            before.append(place)
    starts = np.arange(1 - size if begins else 0, n if ends else n - size + 1)
    if not len(starts):
        return 0.0
    held = np.minimum(starts + size, n) - np.maximum(starts, 0)
    same = np.cumsum(steps)[starts + size - 1]
    return float((100 * same / (size + held - same)).max())


def passages_in(text: Column, index: PassageIndex) -> Column:
    """The benchmark items found in a text column, with their similarity in percent; null has none."""

    @F.arrow_udf("array<struct<item_id: long, similarity: double>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
        return pa.array([[{"item_id": i, "similarity": s} for i, s in row] for row in index.search(texts)], kind)

    return found(text)


def indexes(benchmark: DataFrame, percent: int = 80) -> Iterator[PassageIndex]:
    """The benchmark as indexes of about ITEMS_AT_ONCE items each, so that none outgrows a task."""
    parts = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    rows = benchmark.select(F.col("item_id").cast("long"), "text")
    for part in range(parts):
        yield PassageIndex(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toLocalIterator(), percent)


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, item_id and similarity of each benchmark item that stands in a document.

    Every part of every text is searched. A window counts if at least `percent` of its weighted
    five-word shingles are the item's; words are runs of letters and digits in lower case. An item
    of fewer than five words is found where exactly its words follow each other. Null items and texts
    are left out, and so are items without a word. Repeated rows are reported each; other columns are ignored. Nothing is shuffled.
    """
    hits = None
    for index in indexes(benchmark, percent):
        part = docs.select("doc_id", F.explode(passages_in(F.col("text"), index)).alias("hit")).select("doc_id", "hit.*")
        hits = part if hits is None else hits.union(part)
    return hits


def keep_clean(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The rows whose text holds no benchmark item, columns as they are."""
    for index in indexes(benchmark, percent):
        docs = docs.where(F.size(passages_in(F.col("text"), index)) == 0)
    return docs


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items found in the documents table."""
    docs, items = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(docs, items)
