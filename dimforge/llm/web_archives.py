"""Web archives: write pages as WARC records, and read archives back in parallel.

Archives are plain (uncompressed) WARC files, so that any part of a file can be read on its own.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from dimforge.context import checkpoint_dir

MAGIC = "WARC/1.1\r\n"
BROADCAST_ROWS = 100_000
PLACE = ["file", "offset"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The bare upper-case base-32 SHA-1 of a binary column: five hex digits give four characters."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit("[0-9a-f]{5}"), F.lit(0))  # the digest is computed once, outside the lambdas
    numbers = F.transform(groups, lambda g: F.conv(g, 16, 10).cast("int"))
    character = lambda n, shift: F.substring(F.lit(ALPHABET), F.shiftright(n, shift).bitwiseAND(31) + 1, F.lit(1))
    return F.array_join(F.transform(numbers, lambda n: F.concat(*[character(n, shift) for shift in (15, 10, 5, 0)])), "")


def _small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per page below a new folder; the payload is the html in UTF-8.

    Among equal payloads of at least `least_bytes` bytes, the page with the smallest page_id is
    stored as a response, and the others as revisits that refer to it and hold no payload. Null html
    is an empty payload. A row with the response's own page_id is a response as well, and so is every
    row of a payload whose page_ids are all null. Payloads are compared by SHA-1 and length.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("sha"))
    repeated = rows.where(F.col("bytes") >= least_bytes).groupBy("sha", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    checkpoint_dir(pages.sparkSession)
    repeated = repeated.where("n > 1 and first is not null").drop("n").checkpoint()
    rows = rows.join(_small(repeated), ["sha", "bytes"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Refers-To", F.when(revisit, page("first"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload").cast("string")),
        F.lit("\r\n\r"),  # the writer ends each row with the last line feed
    )
    rows.select(record.alias("value")).write.text(folder)


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where the magic stands, with the text up to the next one and what its header says.

    Spark splits the files at the magic, wherever it stands. The lengths of the parts before it, in
    its own block and in the file's earlier blocks, give each candidate's offset.
    """
    parts = spark.read.option("lineSep", MAGIC).text(folder).select(
        "value", F.octet_length("value").cast("long").alias("size"), F.monotonically_increasing_id().alias("order"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    header = F.substring_index("value", "\r\n\r\n", 1)
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    parts = parts.withColumn("header", F.when(F.octet_length(header) < F.col("size"), header))
    head = F.octet_length("header").cast("long") + 4
    length = F.expr("try_cast(length as long)")
    parts = parts.withColumn("length", field("Content-Length")).withColumn("length", length).withColumn("head", head)
    content = F.substring(F.col("value").cast("binary"), (F.col("head") + 1).cast("int"), F.col("length").cast("int"))
    whole = F.col("size") == F.col("head") + F.col("length") + 4
    page = lambda name: F.regexp_extract(field(name), r"<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return parts.select(
        "file", "block", "order", "size", "value", "head", "length", F.coalesce(whole, F.lit(False)).alias("whole"),
        page("WARC-Record-ID").alias("page_id"), field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Length").try_cast("long").alias("told_bytes"), F.regexp_extract(field("WARC-Payload-Digest"), "sha1:(.*)", 1).alias("told_digest"),
        F.when(whole, base32_sha1(content)).alias("digest"))


def _placed(parts: DataFrame) -> DataFrame:
    """Adds each candidate's byte offset in its file; the text before a file's first magic is left out."""
    step = F.col("size") + len(MAGIC)
    blocks = parts.groupBy("file", "block").agg(F.sum(step).alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(step).over(inside), F.lit(0)) + F.col("base") - len(MAGIC)
    return parts.join(blocks, ["file", "block"]).withColumn("offset", offset).where("offset >= 0")


def _jump(links: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets in order, their successor's row in this block (or their own), and the successor itself."""
    links.sort_values("offset", inplace=True, ignore_index=True)
    at, after = links["offset"].to_numpy(), links["next"].fillna(-1).to_numpy(np.int64)
    row = np.minimum(np.searchsorted(at, after), len(at) - 1)
    return at, np.where(at[row] == after, row, np.arange(len(at))), after


def _exits(links: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of one block, the first offset beyond the block on its chain, by pointer jumping."""
    _, jump, after = _jump(links)
    for _ in range(len(jump).bit_length()):
        jump = jump[jump]
    return links[["file", "offset"]].assign(exit=after[jump])


def _reached(links: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one block that lie on the chain from its entry, by pointer jumping."""
    at, jump, _ = _jump(links)
    seen = at == links["entry"].to_numpy()
    for _ in range(len(jump).bit_length()):
        seen[jump[seen]] = True
        jump = jump[jump]
    return links[["file", "offset"]][seen]


def reachable(links: DataFrame) -> DataFrame:
    """(file, offset) of the records on the chain of successors from the start of each file.

    links: file, block, offset, next. Each block first shortens its own chains to their exits; the
    few entries of blocks are then jumped over in rounds that double the distance, and last each
    block follows its chain from its true entry. No task ever holds more than one block's offsets.
    """
    exits = links.groupBy("file", "block").applyInPandas(_exits, "file string, offset long, exit long").checkpoint()
    starts = links.where("offset = 0").select(*PLACE)
    most = links.groupBy("file").agg(F.countDistinct("block").alias("n")).agg(F.max("n")).first()[0] or 0
    reach = starts
    if most > 1:
        hops = exits.join(exits.select("file", F.col("exit").alias("offset")).distinct(), PLACE).unionByName(exits.where("offset = 0")).distinct()
        for _ in range(most.bit_length()):
            ahead = reach.join(hops, PLACE).select("file", F.col("exit").alias("offset"))
            reach = reach.union(ahead).distinct().checkpoint()
            far = hops.select("file", F.col("offset").alias("exit"), F.col("exit").alias("far"))
            hops = hops.join(far, ["file", "exit"]).select("file", "offset", F.col("far").alias("exit")).checkpoint()
    entries = links.join(reach, PLACE, "left_semi").groupBy("file", "block").agg(F.min("offset").alias("entry"))
    return links.join(entries, ["file", "block"]).groupBy("file", "block").applyInPandas(_reached, "file string, offset long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives below a folder.

    The magic can also stand inside payloads, even with a whole record behind it. Only candidates on
    the chain from the start of the file count: each record's length names the next one's offset.
    Payloads that hold the magic are put together again from their parts. Sizes and digests of
    responses are taken from the payloads read; those of revisits, which have none, from the header.
    """
    checkpoint_dir(spark)
    found = _placed(candidates(spark, folder).drop("value"))
    after = F.col("offset") + len(MAGIC) + F.col("head") + F.col("length") + 4
    found = found.withColumn("next", after).checkpoint()
    real = reachable(found.select("file", "block", "offset", "next")).withColumn("real", F.lit(True))
    found = found.join(real, PLACE, "left").withColumn("real", F.coalesce("real", F.lit(False))).checkpoint()
    told = F.col("record_type") == "revisit"
    result = lambda rows: rows.select(
        "page_id", F.when(told, F.col("told_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(told, F.col("told_digest")).otherwise(F.col("digest")).alias("payload_digest"), "record_type", "refers_to")
    records = result(found.where("real and whole"))
    broken = found.where("not (real and whole)")
    if broken.isEmpty():
        return records
    owner = F.max(F.when(F.col("real"), F.col("offset"))).over(Window.partitionBy("file").orderBy("offset"))
    broken = broken.select("file", "block", "order", "offset", owner.alias("owner")).where("owner is not null").checkpoint()
    texts = candidates(spark, folder).select("file", "block", "order", "value").join(_small(broken), ["file", "block", "order"])
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]), MAGIC)
    texts = texts.groupBy("file", F.col("owner").alias("offset")).agg(text.cast("binary").alias("text"))
    joined = found.where("real and not whole").drop("digest").join(texts, PLACE)
    content = F.substring("text", (F.col("head") + 1).cast("int"), F.col("length").cast("int"))
    return records.unionByName(result(joined.withColumn("digest", base32_sha1(content))))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the pages table below the checkpoint folder and read every record back."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
