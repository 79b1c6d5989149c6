"""Writes pages as WARC archives, the same files on every run, and reads them.

Pages are sorted by id and divided into shards; each shard's task rolls its
files by compressed size. Files are written under temporary names and get
their final ones, with a manifest of them all, only after every task is done.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import stored, with_python_workers

SHARD_BYTES = 64 << 20  # payload per task
FILE_BYTES = 1 << 30  # compressed size at which a shard starts its next file
SAMPLES_PER_SHARD = 50

_MANIFEST = "shard int, file_no int, written string, name string, records long, bytes long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def _record_id(page_id: int | None, digest: str, repeat: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}:{repeat}')}>"


def warc_record(page: dict, repeat: int, date: str) -> bytes:
    """One record with regenerated headers; ``page`` as in :func:`_write_shard`.

    A revisit has the headers of its response, whose length tells the size of
    the payload that it leaves out. Page ids go in extension fields.
    """
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    first = page["page_id"] == page["response_id"] and repeat == 0
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if first else b""
    url = "".join(c if c.isprintable() and c != " " else "%{:02X}".format(ord(c)) for c in page["url"] or "")
    fields = {
        "WARC-Type": "response" if first else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, repeat),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if not first:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(page["response_id"], digest, 0)
        fields["Refers-To-Page-ID"] = page["response_id"]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page_id of every shard but the first; pages: page_id, chars.

    They come from a sample chosen by a hash of the ids, so the same pages
    give the same shards; the sample has some 50 ids per shard.
    """
    size = pages.agg(F.count("page_id").alias("n"), F.sum("chars").alias("chars")).first()
    shards = math.ceil((size["chars"] or 0) / shard_bytes)
    if shards < 2:
        return np.empty(0, dtype=np.int64)
    every = max(1, size["n"] // (shards * SAMPLES_PER_SHARD))
    sample = pages.select("page_id").where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    ids = np.sort(sample.toPandas()["page_id"].to_numpy(dtype=np.int64))
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, date: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes one record per row of ``pages`` (page_id, url, html) to ``folder``.

    Of rows with equal html the one with the largest page_id is written in
    full, the others as revisits of it; of exact repeats the first is. NULL
    html is empty; rows with a NULL page_id come first.

    ``folder`` must be new and reached by all executors: a path, or a URI of a
    file system that pyarrow knows. A task that runs again writes new temporary
    files; only the files that the successful tasks report are renamed.
    Returns the manifest, which is also stored in ``folder``.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    digests = stored(pages.select("page_id", "digest", F.length("html").alias("chars")), "page-digests")
    # Stored, so that the join can split a digest that very many pages have.
    responses = stored(digests.groupBy("digest").agg(F.max("page_id").alias("response_id")), "responses")
    bounds = _shard_bounds(digests, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0).to_numpy(dtype=np.int64), "right")))

    temporary = f"{folder.rstrip('/')}/_temporary"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(temporary)
        files.create_dir(path)
        out, row, last, repeat, note = None, None, None, 0, None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("shard", pa.int32()), ("file_no", pa.int32()), ("written", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]
            ))

        for batch in batches:
            for start in range(0, len(batch), 100):
                for page in batch.slice(start, 100).to_pylist():
                    this = (page["page_id"], page["digest"])
                    if page["html"] is None:
                        note = (this, page["response_id"])
                        continue
                    page["response_id"] = note[1] if note and note[0] == this else page["page_id"]
                    if row and (row["shard"] != page["shard"] or row["bytes"] >= file_bytes):
                        yield close()
                        file_no = row["file_no"] + 1 if row["shard"] == page["shard"] else 0
                        row = None
                    elif not row:
                        file_no = 0
                    if not row:
                        name = uuid.uuid4().hex
                        out = files.open_output_stream(f"{path}/{name}", compression=None)
                        final = f"pages-{page['shard']:06d}-{file_no:04d}.warc.gz"
                        row = {"shard": page["shard"], "file_no": file_no, "written": name, "name": final, "records": 0, "bytes": 0}
                    repeat, last = (repeat + 1 if this == last else 0), this
                    member = gzip.compress(warc_record(page, repeat, date), 6, mtime=0)
                    out.write(member)
                    row["records"] += 1
                    row["bytes"] += len(member)
        if row:
            yield close()

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source, target = f"{path}/_temporary/{row['written']}", f"{path}/{row['name']}"
                # A task that runs again finds its files renamed already.
                if files.get_file_info(source).is_file:
                    files.move(source, target)
            yield batch

    # What a revisit refers to reaches its shard as a note, a row without html
    # that comes before the page. Payloads thus move once, straight to shards.
    notes = digests.join(responses, "digest").where("NOT page_id <=> response_id").select("page_id", "digest", "response_id")
    sharded = (
        with_python_workers(pages).unionByName(notes, allowMissingColumns=True)
        .withColumn("shard", shard_of("page_id"))
        .repartitionById(len(bounds) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
    )
    written = stored(sharded.mapInArrow(write_shard, _MANIFEST), "archives-written")
    written.repartition(len(bounds) + 1, "name").mapInArrow(rename, _MANIFEST).write.parquet(f"{folder.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{folder.rstrip('/')}/_manifest")


def _read_record(stream) -> dict | None:
    """The next record: its fields and, for responses, the payload."""
    if not stream.readline():
        return None

    def fields() -> dict[str, str]:
        lines = iter(stream.readline, b"\r\n")
        return {k.lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}

    head = fields()
    stream.readline()  # the HTTP status
    http = fields()
    size = int(http["content-length"])
    response = head["warc-type"] == "response"
    payload = stream.read(size) if response else None
    stream.read(4)
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {head['warc-record-id']}")
    number = lambda name: int(head[name]) if name in head else None
    return {
        "page_id": number("page-id"), "url": head["warc-target-uri"], "record_type": head["warc-type"],
        "refers_to": number("refers-to-page-id"), "payload_bytes": size, "payload_digest": digest,
        "payload": payload.decode() if response else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``'s manifest.

    Columns: page_id, url, record_type, refers_to (the page that a revisit
    repeats), payload_bytes and payload_digest (of the full payload, also for
    revisits), payload (NULL for revisits). Payload digests are verified.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows = []
                    while record := _read_record(stream):
                        rows.append(record)
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    manifest = spark.read.parquet(f"{folder.rstrip('/')}/_manifest").select("name")
    # One task per archive: without a number, Spark would merge the few names into one task.
    return with_python_workers(manifest.repartition(max(manifest.count(), 1))).mapInArrow(read, _RECORDS)
