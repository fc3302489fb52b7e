"""Writes web pages to WARC archives compressed with a shared dictionary, and reads them.

A Zstandard dictionary is trained on a sample of the pages and stands in a
skippable frame at the head of every archive. Each record is a frame of its
own, so it can be read alone, and yet compresses about as well as if its
neighbours were known. A payload that occurs again is not stored again: its
record is a ``revisit`` that refers to the first page with that payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize, new_output_dir

#: Skippable frame that holds the dictionary of a WARC archive.
DICTIONARY_FRAME = 0x184D2A5D
#: Pages that the dictionary is trained on, the most characters taken of each, and its size.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 20_000, 64 << 10
LEVEL = 6

_PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the path in it."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def train(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; few or uniform pages serve as one themselves.

    The sample is chosen by hashes alone, so only its own pages reach the
    driver, each payload once, however many tasks read the table.
    """
    hashed = pages.where(F.length("html") > 0).select("html", F.xxhash64("html").alias("hash"))
    chosen = [row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).collect()]
    sample = (
        hashed.where(F.col("hash").isin(chosen)).select("hash", F.substring("html", 1, SAMPLE_CHARS).alias("html"))
        .dropDuplicates(["hash"]).orderBy("hash").collect()
    )
    texts = [row.html.encode("utf-8", "replace") for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def record(page: dict[str, Any], date: str) -> bytes:
    """A WARC record with an HTTP response; a revisit keeps only the response's headers."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    block = http if revisit else http + payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def with_first_page(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the smallest page_id with the same payload, if that is another page."""
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    repeated = (
        keyed.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first")
    )
    # Written first, so that the join can split the copies of a frequent payload over many tasks.
    joined = keyed.join(materialize(repeated, "repeated_payloads"), "digest", "left")
    return joined.select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Writes pages (page_id, url, html) to archives in ``folder``; returns their file names and records.

    Each task writes files of its own, named anew at every attempt, and only
    the returned files belong to the archive: what a lost task left behind is
    not listed. Payloads of at least ``least_bytes`` are stored once. NULL
    html is an empty payload, NULL url an empty address. Rows without a
    page_id, and all rows that carry a payload's smallest page_id, are responses.
    """
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(train(pages))
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        name, count, out = f"pages-{uuid.uuid4().hex}.warc.zst", 0, None
        known = zstandard.ZstdCompressionDict(dictionary.value)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
        try:
            for batch in batches:
                for page in batch.to_pylist():
                    if out is None:
                        files.create_dir(path, recursive=True)
                        out = files.open_output_stream(f"{path}/{name}")
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.value)) + dictionary.value)
                    out.write(packer.compress(record(page, stamp)))
                    count += 1
        finally:
            if out is not None:
                out.close()
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["file", "records"])

    return materialize(with_first_page(pages, least_bytes).mapInArrow(write, "file string, records long"), "archive_files")


def records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    with unpacker.stream_reader(source, read_across_frames=True) as plain:
        waiting = b""

        def take(until: bytes | int) -> bytes:
            nonlocal waiting
            parts = bytearray(waiting)
            while (end := parts.find(until) + len(until) if isinstance(until, bytes) and until in parts else
                   until if isinstance(until, int) and len(parts) >= until else -1) < 0:
                more = plain.read(1 << 16)
                if not more:
                    if parts:
                        raise ValueError("the archive ends within a record")
                    return b""
                parts += more
            waiting = bytes(parts[end:])
            return bytes(parts[:end])

        while head := take(b"\r\n\r\n"):
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
            block = take(int(fields["Content-Length"]))
            take(4)
            yield fields, block


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Reads archived pages back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A payload that is stored is measured anew and must match its record's
    digest; a revisit states length and digest of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)

        def page(text: str | None) -> int | None:
            number = (text or "").removeprefix("<urn:page:").removesuffix(">")
            return int(number) if number else None

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{path}/{name}") as source:
                    for fields, block in records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and (
                            size != len(payload) or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        ):
                            raise ValueError(f"{name}: damaged payload in {fields['WARC-Record-ID']}")
                        rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    spread = archives.select("file").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(read, _PAGE)


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the pages table and reads every record back."""
    folder = new_output_dir(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder), folder)
