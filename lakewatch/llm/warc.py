"""WARC archives: writing records, reading them back and assembling captures.

A crawler stores one fetch as several records: the request, the response (or a
revisit that refers to an earlier equal response) and metadata. They name each
other in WARC-Concurrent-To; ``assemble_captures`` joins them into one row.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.tables import broadcast_if_small, stored

# Bytes of one archive file; a task holds one file in memory.
ARCHIVE_BYTES = 16 << 20
# Payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
RECORD = ("record_id string, type string, target_uri string, date string, "
          "concurrent_to array<string>, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def mark_revisits(captures: DataFrame, key: str, payload: str,
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the smallest key with the same payload.

    ``refers_to`` is null for that capture itself and for payloads under
    ``min_bytes``. Only digests that repeat are joined back. Rows that share the
    smallest key all keep their payload, as do copies that have no key at all.
    """
    hashed = captures.withColumn("payload_digest", F.sha2(F.col(payload), 256))
    first = (hashed.filter(F.octet_length(payload) >= min_bytes).groupBy("payload_digest")
             .agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").drop("copies"))
    first = broadcast_if_small(stored(first, "repeated-payloads"))
    joined = hashed.join(first, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(
        ~F.col("refers_to").eqNullSafe(F.col(key)), F.col("refers_to")))


def record_text(kind: Column | str, record_id: Column, uri: Column, date: Column,
                content_type: str, block: Column, concurrent_to: Column | None = None,
                refers_to: Column | None = None, digest: Column | None = None) -> Column:
    """One WARC record without the two line ends that close it."""
    def field(name: str, value: Column | None) -> Column:
        if value is None:
            return F.lit("")
        clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
        return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))

    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind),
        field("WARC-Record-ID", record_id), field("WARC-Date", date),
        field("WARC-Target-URI", uri), field("WARC-Concurrent-To", concurrent_to),
        field("WARC-Refers-To", refers_to),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)
              if digest is not None else None),
        field("Content-Type", F.lit(content_type)),
        field("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def write_archives(records: DataFrame, path: str, record_bytes: int) -> None:
    """Write one text column of records as gzipped WARC files of about ``ARCHIVE_BYTES`` each.

    ``record_bytes`` is the mean size of a record. A record ends with two line
    ends, which Spark's text writer adds as its line separator.
    """
    (records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // max(1, record_bytes))).text(path))


def _parse(content: bytes) -> Iterator[tuple]:
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        body = content.index(b"\r\n\r\n", at) + 4
        fields: dict[str, list[str]] = {}
        for line in content[at:body - 4].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        one = {name: values[0] for name, values in fields.items()}
        at = body + int(one.get("content-length", 0))
        payload = content[body:at]
        size = len(payload)
        if one.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            size = len(payload)
            if one["warc-type"] == "revisit":
                for line in head.lower().split(b"\r\n"):
                    if line.startswith(b"content-length:"):
                        size = int(line.partition(b":")[2])
        yield (one.get("warc-record-id"), one.get("warc-type"), one.get("warc-target-uri"),
               one.get("warc-date"), fields.get("warc-concurrent-to", []),
               one.get("warc-refers-to"),
               one.get("warc-payload-digest", "").removeprefix("sha256:") or None, size, payload)


def read_archives(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per record of all archives in a folder, gzipped or not, payloads whole."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                if content[:2] == b"\x1f\x8b":
                    content = gzip.decompress(content)
                for record in _parse(content):
                    rows.append(record)
                    size += len(record[-1])
                    if size > ARCHIVE_BYTES // 4:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``requests`` and ``metadata``.

    A response or revisit record makes a capture. Other records join it when
    either side names the other in WARC-Concurrent-To, or through one more
    record, as metadata that names only the request. Only identifiers take part
    in finding the links. Records that lead to no capture are left out; a record
    stored twice makes two captures with the same companions.
    """
    is_capture = F.col("type").isin("response", "revisit")
    # The links are found on a table without the payloads of responses.
    light = stored(records.withColumn("payload", F.when(~is_capture, F.col("payload"))), "records")
    named = light.select("record_id", F.explode("concurrent_to").alias("other"))
    links = named.union(named.select("other", "record_id")).distinct()
    captures = light.filter(is_capture).select(F.col("record_id").alias("capture")).distinct()
    direct = links.join(captures, F.col("other") == F.col("capture")).select("record_id", "capture")
    onward = links.join(direct.withColumnRenamed("record_id", "other"), "other").select(
        "record_id", "capture")
    members = direct.union(onward).distinct()
    others = light.filter(~is_capture).join(members, "record_id")
    whole = F.struct(*[F.col(name) for name in records.columns])
    grouped = others.groupBy("capture").agg(
        F.collect_set(F.when(F.col("type") == "request", whole)).alias("requests"),
        F.collect_set(F.when(F.col("type") == "metadata", whole)).alias("metadata"))
    return records.filter(is_capture).select(whole.alias("response")).join(
        grouped, F.col("response.record_id") == F.col("capture"), "left").select(
        "response", "requests", "metadata")
