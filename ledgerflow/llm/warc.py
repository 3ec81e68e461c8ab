"""WARC archives of web pages, written in parallel with the same files on every run.

Pages are sorted by id into shards, and a shard's records go to files that are closed once their
compressed size reaches a limit. Headers and digests are made anew. Files get their names when
complete, and the archive consists of the files in its manifest table, which Spark commits last.
So a lost executor or a repeated task leaves nothing half written.

Of pages with equal payloads of ``min_bytes`` or more, the one with the smallest id is a
``response`` record and the others are ``revisit`` records without payload that refer to it. A
null payload is empty. A page without id is always a response, and a row that repeats id and
payload of another revisits that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import join_groups, keep
from ledgerflow.llm.shards import in_shards, open_file, published
from ledgerflow.session import new_work_dir

FILE_BYTES = 128 * 1024 * 1024
SHARD_PAGES = 8_192
# Of payloads before compression.
SHARD_BYTES = 512 * 1024 * 1024
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, shard int, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest_text(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None, copy: int = 0) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}{f':{copy}' if copy else ''}>"


def page_of(name: str) -> int | None:
    text = name.strip("<>").split(":")[2]
    return int(text) if text else None


def record_bytes(kind: str, name: str, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One record, compressed as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {target}"] if url is not None else []
    head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_name(refers_to)}"] if kind == "revisit" else []
    head += [f"WARC-Payload-Digest: sha1:{digest_text(payload)}", f"WARC-Block-Digest: sha1:{digest_text(block)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def _write_files(folder: str, file_bytes: int, date: str):
    """Rows sorted by shard and page to archive files; gives the manifest's rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        shard, number, records, size, page = None, 0, 0, 0, (None, None)
        earlier: dict[str, int] = {}
        copies = 0
        with ExitStack() as files:
            out = None

            def finish() -> None:
                nonlocal out, records, size, number
                if out is not None:
                    files.close()
                    done.append((file_name, shard, records, size))
                    out, records, size, number = None, 0, 0, number + 1

            for batch in batches:
                for row_shard, page_id, is_page, digest, refers_to, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if row_shard != shard:
                        finish()
                        shard, number = row_shard, 0
                    if (shard, page_id) != page:
                        page, earlier, copies = (shard, page_id), {}, 0
                    if not is_page:
                        earlier[digest] = refers_to
                        continue
                    payload = (html or "").encode("utf-8", "surrogatepass")
                    first = earlier.get(digest) if page_id is not None else None
                    record = record_bytes("response" if first is None else "revisit", record_name(page_id, copies), url, payload, date, first)
                    copies += 1
                    if digest is not None:
                        earlier.setdefault(digest, page_id)
                    if out is None:
                        file_name = f"part-{shard:06d}-{number:04d}.warc.gz"
                        out = files.enter_context(published(folder, file_name))
                    out.write(record)
                    records, size = records + 1, size + len(record)
                    if size >= file_bytes:
                        finish()
            finish()
        columns = list(zip(*done, strict=True)) or [[]] * 4
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["file", "shard", "records", "bytes"])

    return write


def write_archive(
    pages: DataFrame,
    folder: str | None = None,
    min_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_pages: int = SHARD_PAGES,
    shard_bytes: int = SHARD_BYTES,
    date: str = DATE,
) -> tuple[str, DataFrame]:
    """Write ``pages`` (``page_id, url, html``); returns the folder and its manifest.

    ``folder`` must be new and reachable by all executors; by default it is made in the
    cluster's shared folder.
    """
    spark = pages.sparkSession
    folder = folder or new_work_dir(spark, "warc")
    html = F.coalesce("html", F.lit(""))
    shared = F.when(F.octet_length(html) >= min_bytes, F.sha1(html.cast("binary")))
    digests = keep(pages.select("page_id", shared.alias("digest"), F.octet_length(html).alias("bytes")), "page-digests")
    known = digests.where("page_id is not null and digest is not null").drop("bytes")
    groups = keep(known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1"), "payloads")
    revisits = join_groups(known, groups, "digest", "n", digests.count()).where("page_id > refers_to").distinct()
    rows = revisits.select(
        "page_id", F.lit(False).alias("is_page"), "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")
    ).unionByName(pages.select("page_id", F.lit(True).alias("is_page"), shared.alias("digest"), F.lit(None).cast("long").alias("refers_to"), "url", "html"))
    sharded = in_shards(rows, digests, "page_id", shard_pages, shard_bytes, ["is_page", "digest", "url"])
    ordered = sharded.select("shard", "page_id", "is_page", "digest", "refers_to", "url", "html")
    manifest = ordered.mapInArrow(_write_files(folder, file_bytes, date), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return folder, spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive file."""
    with gzip.GzipFile(fileobj=stream) as data:
        while version := data.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while line := data.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = data.read(int(headers["Content-Length"]))
            if data.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
            yield headers, block


def read_archive(folder: str, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the manifest's files, with digests verified."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows: list[tuple] = []
                held = 0
                with open_file(folder, file) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Block-Digest"] != f"sha1:{digest_text(block)}" or kind == "response" and digest != digest_text(payload):
                            raise ValueError(f"wrong digest in {file}: {headers['WARC-Record-ID']}")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        first = page_of(headers["WARC-Refers-To"]) if kind == "revisit" else None
                        whole = payload if payloads and kind == "response" else None
                        rows.append((page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind, first, whole))
                        held += len(whole or b"") + 200
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    files = manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4)
    return files.mapInArrow(read, RECORDS)
