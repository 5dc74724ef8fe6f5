"""WARC archives as a table of record chunks.

A record is a row with its header (chunk 0) followed by rows with at most
``CHUNK`` bytes of its payload, each carrying the SHA-256 of the payload up to its
end. Payloads are cut inside Spark's scan, so Python sees one chunk at a time and
no step holds an oversized record whole. Payloads of one chunk are hashed by Spark
itself; longer ones stream through a task in chunk order. The bytes of a record's
rows in order, followed by two line ends, are the record as WARC 1.1 defines it.

Payloads of 100 bytes or more are stored once: the record with the smallest id
is the response, later ones are revisits that refer to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import new_location, shared_dir

CHUNK = 32 * 1024
SHARED_FROM = 100  # bytes of payload from which equal payloads are stored once
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _running_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fills ``digest`` with the SHA-256 of the record's payload so far; chunks come in order, a record's together."""
    state = None
    for batch in batches:
        digests = []
        for number, data in zip(batch["chunk"], batch["data"]):
            if number == 1:
                state = sha256()
            state.update(data)
            digests.append(state.hexdigest())
        yield batch.assign(digest=digests)


def _chunks(payloads: DataFrame) -> DataFrame:
    """``payload`` cut into rows numbered from 1."""
    count = F.greatest(F.ceil(F.octet_length("payload") / CHUNK), F.lit(1)).cast("int")
    return payloads.withColumn("chunk", F.explode(F.sequence(F.lit(1), count))).withColumn(
        "data", F.substring(F.col("payload"), (F.col("chunk") - 1) * CHUNK + 1, F.lit(CHUNK))
    )


def payload_digests(payloads: DataFrame) -> DataFrame:
    """``page_id``, ``version``, ``url``, ``payload_bytes`` and ``payload_digest`` of every row of ``payloads``."""
    size = F.octet_length("payload").cast("long")
    own = ("page_id", "version", "url")
    short = payloads.where(size <= CHUNK).select(*own, size.alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    long = (
        _chunks(payloads.where(size > CHUNK)).select(*own, "chunk", size.alias("payload_bytes"), "data")
        .mapInPandas(_running_digests, "page_id long, version long, url string, chunk int, payload_bytes long, data binary, digest string")
        .where(F.col("chunk") == F.ceil(F.col("payload_bytes") / CHUNK))
        .select(*own, "payload_bytes", F.col("digest").alias("payload_digest"))
    )
    return short.union(long)


def _header() -> Column:
    """The record's header, and for responses that of the HTTP message."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record(F.col("refers_to"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes") + len(_HTTP)).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(_HTTP),
    ).cast("binary")


def _kept_chunks(payloads: DataFrame, kept: DataFrame) -> DataFrame:
    """The chunks of the payloads in ``kept``, each once; a payload's stand together and in order."""
    keys = ["page_id", "version"]
    chunks = _chunks(payloads).select(*keys, "chunk", "data").repartition(*keys).join(kept, keys)
    # Equal rows repeat their chunks.
    repeat = F.row_number().over(Window.partitionBy(*keys, "chunk").orderBy("chunk"))
    return chunks.withColumn("_repeat", repeat).where("_repeat = 1").drop("_repeat").sortWithinPartitions(*keys, "chunk")


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes one record per page (``page_id``, ``url``, ``html``) as a chunk table at ``path``.

    Null html is an empty payload, a null url an empty address. A page needs an id
    to be a record: rows without one aren't written, and of rows that repeat an
    id one is. Other columns are ignored.
    """
    shared_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), F.xxhash64("url", payload).alias("version"), "url", payload.alias("payload")
    )
    known = payload_digests(payloads).dropDuplicates(["page_id"]).checkpoint()  # settles which of the rows that repeat an id is kept
    first = known.where(F.col("payload_bytes") >= SHARED_FROM).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    stored = F.when(F.col("refers_to").isNull() & (F.col("payload_bytes") > 0), F.ceil(F.col("payload_bytes") / CHUNK).cast("int")).otherwise(0)
    told = (
        known.join(first, "payload_digest", "left")
        .withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))
        .withColumn("chunks", stored)
    )
    columns = ("page_id", "chunks", "chunk", "data", "digest")
    none = F.lit(None).cast("string")
    headers = told.select("page_id", "chunks", F.lit(0).alias("chunk"), _header().alias("data"), none.alias("digest"))
    kept = told.where("chunks > 0").select("page_id", "version", "chunks", "payload_digest")
    long = F.octet_length("payload") > CHUNK
    short = _kept_chunks(payloads.where(~long), kept).withColumn("digest", F.col("payload_digest"))
    headers.union(short.select(*columns)).write.parquet(f"{path}/whole")
    split = _kept_chunks(payloads.where(long), kept).withColumn("digest", none).select(*columns)
    split.mapInPandas(_running_digests, split.schema).write.parquet(f"{path}/split")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """What each record of an archive says and holds.

    ``payload_bytes`` and ``payload_digest`` come from the stored payload, for
    revisits from the header; ``intact`` tells if payload and header agree.
    """
    whole, split = spark.read.parquet(f"{path}/whole"), spark.read.parquet(f"{path}/split")
    text = F.col("data").cast("string")
    field = lambda name, pattern: F.regexp_extract(text, rf"\r\n{name}: {pattern}\r\n", 1)
    headers = whole.where("chunk = 0").select(
        "page_id", "chunks",
        field("WARC-Type", "(.*)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:(.*)").alias("told_digest"),
        field("Payload-Length", "([0-9]+)").try_cast("long").alias("told_bytes"),
    )
    short = whole.where("chunk = 1").select("page_id", F.octet_length("data").cast("long").alias("bytes"), F.sha2("data", 256).alias("digest"))
    ordered = split.repartition("page_id").sortWithinPartitions("page_id", "chunk")
    long = (
        ordered.mapInPandas(_running_digests, split.schema)
        .groupBy("page_id").agg(F.sum(F.octet_length("data")).alias("bytes"), F.max_by("digest", "chunk").alias("digest"))
    )
    stored = headers.join(short.union(long), "page_id", "left")
    empty = (F.col("record_type") == "response") & (F.col("chunks") == 0)
    size = F.when(empty, 0).otherwise(F.coalesce("bytes", "told_bytes"))
    digest = F.when(empty, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("digest", "told_digest"))
    return stored.select(
        "page_id", size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to",
        ((size == F.col("told_bytes")) & (digest == F.col("told_digest"))).alias("intact"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to an archive and reads its records back."""
    path = new_location(spark, "archive")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archive(spark, path)
