"""Allow and block rules for urls, looked up in a memory-mapped array of sorted digests."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Spark's xxhash64 starts from this seed; the same digest then sorts in Spark and probes in tasks.
SEED = 42
#: Rules of the pages report: host and path, and what happens to urls below them.
PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_of(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to '?', '#' or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class DigestIndex:
    """Rules in one file: sorted 64-bit digests, each rule's place, its verdict, and its full text.

    The file is mapped, not read, so a task holds only the pages that its probes touch.
    """

    def __init__(self, file: str) -> None:
        self.n, self.blob_size, n_lengths, n_depths = (int(x) for x in np.fromfile(file, np.int64, 4))
        self.path_lengths = np.fromfile(file, np.int64, n_lengths, offset=32).tolist()
        self.depths = np.fromfile(file, np.int64, n_depths, offset=32 + 8 * n_lengths).tolist()
        at = 32 + 8 * (n_lengths + n_depths)
        part = lambda kind, n, at: np.memmap(file, kind, "r", at, (n,)) if n else np.zeros(0, kind)
        self.digests = part(np.int64, self.n, at)
        self.places = part(np.int64, self.n + 1, at + 8 * self.n)
        self.allows = part(np.bool_, self.n, at + 16 * self.n + 8)
        self.texts = part(np.uint8, self.blob_size, at + 17 * self.n + 8)

    @staticmethod
    def write(file: Path, rules: Iterable[tuple[int, str, str]]) -> None:
        """rules: (digest, rule, verdict) by ascending digest; only one column's numbers are held at a time."""
        digests, places, allows, lengths, depths = [], [0], [], set(), set()
        with tempfile.TemporaryFile() as texts, file.open("wb") as out:
            for digest, rule, verdict in rules:
                places.append(places[-1] + texts.write(rule.encode()))
                digests.append(digest)
                allows.append(verdict == "allow")
                lengths.add(len(rule) - rule.index("/"))
                depths.add(rule[: rule.index("/")].count("."))
            for part in ([len(digests), places[-1], len(lengths), len(depths)], sorted(lengths, reverse=True), sorted(depths), digests, places):
                out.write(np.array(part, np.int64).tobytes())
            out.write(np.array(allows, np.bool_).tobytes())
            texts.seek(0)
            shutil.copyfileobj(texts, out)

    def find(self, texts: list[str]) -> np.ndarray:
        """Row of each text in the index, or -1: a binary search over digests, confirmed by the stored text."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(t.encode(), SEED) for t in texts), np.uint64, len(texts)).view(np.int64)
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(texts), -1)
        for k in np.flatnonzero(self.digests[np.minimum(at, self.n - 1)] == wanted) if self.n else ():
            row, text = int(at[k]), texts[k].encode()
            while row < self.n and self.digests[row] == wanted[k]:
                if bytes(self.texts[self.places[row] : self.places[row + 1]]) == text:
                    found[k] = row
                    break
                row += 1
        return found

    def match(self, hosts: list[str], paths: list[str]) -> Iterator[tuple[str | None, str | None]]:
        """The longest rule that fits each url, and its verdict."""
        texts, owners = [], []
        for k, (host, path) in enumerate(zip(hosts, paths)):
            ends = []  # the host's last parts, as many as some rule's host has
            for dots in self.depths:
                before, *last = host.rsplit(".", dots + 1)
                if len(last) > dots:
                    ends.append(host[len(before) + 1 :])
                elif len(last) == dots:
                    ends.append(host)
            fits = [end + path[:n] for end in ends if end for n in self.path_lengths if n <= len(path)]
            texts += sorted(fits, key=len, reverse=True)
            owners += [k] * len(fits)
        best: dict[int, int] = {}
        found = self.find(texts)
        for k in np.flatnonzero(found >= 0).tolist():
            best.setdefault(owners[k], k)
        for k in range(len(hosts)):
            yield (texts[best[k]], "allow" if self.allows[found[best[k]]] else "block") if k in best else (None, None)


def publish_index(rules: DataFrame) -> str:
    """Write the index of (rule, verdict) rows and hand it to every executor; returns its name there.

    Spark sorts the rules and the driver writes them as a stream. Repeated rules keep 'allow' before
    'block'; rules that are null or hold no '/' are left out.
    """
    spark = rules.sparkSession
    folder = Path(tempfile.mkdtemp(prefix="url-rules-"))
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    file = folder / f"{uuid.uuid4().hex}.rules"
    unique = rules.where("rule like '%/%'").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    rows = unique.select(F.xxhash64("rule").alias("digest"), "rule", "verdict").orderBy("digest", "rule")
    DigestIndex.write(file, rows.toLocalIterator())
    spark.sparkContext.addFile(str(file))
    return file.name


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, the longest fitting rule and the verdict on each url.

    rules: `rule` (host and path, such as 'example.net/en/') and `verdict` (allow or block). A rule
    fits its host and all subdomains if the url's path starts with the rule's path; among rules of
    equal length the one with the longer host wins. Urls without a rule get `otherwise`. A null url,
    or one without '://', has an empty host and path. One row per input row; other columns are ignored.
    """
    name, opened = publish_index(rules), []

    @F.arrow_udf("rule string, verdict string")
    def matched(host: pa.Array, path: pa.Array) -> pa.Array:
        if not opened:
            opened.append(DigestIndex(SparkFiles.get(name)))
        found = list(opened[0].match(host.to_pylist(), path.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*found)] or [pa.array([], pa.string())] * 2, ["rule", "verdict"])

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("found", matched("host", "path"))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of PAGE_RULES on every url of the pages table."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), spark.createDataFrame(PAGE_RULES, "rule string, verdict string"))
