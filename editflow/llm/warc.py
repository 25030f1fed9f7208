"""WARC archives with a two-level capture index.

``write_archive`` writes one WARC 1.1 record per page, each compressed on its own as a gzip
member. A page whose payload an earlier page already has becomes a revisit record without
the payload.

``write_index`` builds the capture index. Its keys are URLs with the host reversed
(``org,example)/path``), so that a site's captures stand together. The sorted keys are
packed into compressed blocks, and a sparse directory keeps the first and last key of
each block. ``read_captures`` searches the directory, opens only blocks that can hold a
wanted key, and then reads only the byte ranges of the captures it found.

All files lie in one folder that every executor reaches. Spark's own writers make
them, so a failed or repeated task leaves no partial file behind.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Adjacent captures are read together up to this many bytes.
READ_BYTES = 4 << 20
#: An archive is scanned in pieces of this many bytes.
SCAN_BYTES = 1 << 16
#: Makes zlib write and read gzip members.
GZIP = 31
#: Stands between the records of an archive: a gzip member without content, which adds nothing to the text.
NO_CONTENT = zlib.compress(b"", wbits=GZIP)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: each five hexadecimal digits are four base32 digits."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), HEX_DIGITS, BASE32_DIGITS)


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2026-01-01T00:00:00Z",
                  least_revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes the one with the
    smallest id is a response, and the others revisit it. A null html is an empty
    payload, a null url is left out of the record, and rows that repeat the smallest
    id are all responses, as are rows with a null id where no row of their payload has one.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .select("*", F.octet_length("payload").alias("size"), base32_sha1(F.col("payload")).alias("digest")))
    # Only payloads that repeat are joined back, on their digests.
    firsts = (rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    joined = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.col("first_id").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(END))
    body = F.when(F.col("revisit"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                  "WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.octet_length("body")))
    records = (joined.withColumn("revisit", revisit).withColumns({"http": http, "body": body})
               .select(F.concat(F.encode(header, "UTF-8"), F.lit(END).cast("binary"),
                                F.encode("http", "UTF-8"), "body", F.lit(END).cast("binary")).alias("record")))
    # The text writer copies the bytes of a string as they are; the encoding is that of the separator.
    (records.mapInArrow(compressed, "record binary").select(F.col("record").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", NO_CONTENT.decode("latin-1")).text(f"{folder}/archive"))


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member. The fastest level makes web pages almost as small as the others do."""
    for batch in batches:
        members = [zlib.compress(record.as_buffer(), 1, GZIP) for record in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])


def opened(path: str) -> pa.NativeFile:
    """Open a file for random reads on whatever storage its address names."""
    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return system.open_input_file(name)


def search_key(url: str | None) -> str:
    """The URL with its host reversed, so that keys of a domain sort together."""
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + f"){parts.path or '/'}{query}"


def fields(header: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header."""
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def scan(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    """Key, offset and length of each compressed record of an archive, keeping no more than its header."""
    at, data = 0, file.read(SCAN_BYTES)
    while data:
        member, header, length = zlib.decompressobj(GZIP), b"", 0
        while not member.eof:
            if not data:
                raise EOFError(f"the archive ends within the record at {at}")
            text = member.decompress(data)
            if END.encode() not in header:
                header += text
            length += len(data) - len(member.unused_data)
            data = member.unused_data or file.read(SCAN_BYTES)
        if header:
            yield search_key(fields(header.partition(END.encode())[0]).get("warc-target-uri")), at, length
        at += length


def write_index(spark: SparkSession, folder: str, block_entries: int = 3000) -> None:
    """Index the archives under ``folder``: sorted keys in compressed blocks, and their directory."""
    files = spark.read.format("binaryFile").load(f"{folder}/archive").select("path")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            found = []
            with opened(path) as file:
                for key, offset, length in scan(file):
                    found.append({"key": key, "path": path, "offset": offset, "length": length})
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist(found)
                        found = []
            if found:
                yield pa.RecordBatch.from_pylist(found)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            rows.append(row)
            if len(rows) == block_entries:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    def packed(rows: list[dict]) -> pa.RecordBatch:
        lines = "\n".join(f"{r['key']}\t{r['path']}\t{r['offset']}\t{r['length']}" for r in rows)
        return pa.RecordBatch.from_pylist([{
            "first_key": rows[0]["key"], "last_key": rows[-1]["key"], "entries": len(rows),
            "block": zlib.compress(lines.encode("utf-8", "surrogateescape"))}])

    order = ["key", "path", "offset"]  # the place of a capture splits even a single very frequent key
    (files.mapInArrow(entries, "key string, path string, offset bigint, length bigint")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, "first_key string, last_key string, entries bigint, block binary")
     .write.parquet(f"{folder}/index"))


def read_captures(spark: SparkSession, folder: str, urls: list[str] | None = None) -> DataFrame:
    """Read captures back through the index: those of ``urls``, or all of them.

    Returns ``page_id`` (bigint), ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``. A response whose payload does not match
    its digest raises an error.
    """
    wanted = None if urls is None else sorted({search_key(u) for u in urls})
    index = spark.read.schema("first_key string, last_key string, entries bigint, block binary").parquet(f"{folder}/index")
    if wanted is not None:
        index = index.where((F.col("last_key") >= (wanted or [""])[0]) & (F.col("first_key") <= (wanted or [""])[-1]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = wanted
            if wanted is not None:
                keys = wanted[bisect_left(wanted, row["first_key"]):]
                if not keys or keys[0] > row["last_key"]:
                    continue
            lines = [line.split("\t") for line in zlib.decompress(row["block"]).decode("utf-8", "surrogateescape").split("\n")]
            if keys is not None:
                starts = [line[0] for line in lines]
                lines = [line for k in keys if k <= row["last_key"]
                         for line in lines[bisect_left(starts, k):bisect_left(starts, k + "\0")]]
            if lines:
                yield pa.RecordBatch.from_pylist([{"path": p, "offset": int(o), "length": int(n)} for _, p, o, n in lines])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, run = None, None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if run and (row["path"] != path or row["offset"] + row["length"] - run[0][0] > READ_BYTES
                        or row["offset"] > run[-1][0] + run[-1][1] + READ_BYTES // 64):
                yield from read(file, run)
                run = []
            if row["path"] != path:
                path = row["path"]
                if file:
                    file.close()
                file = opened(path)
            run.append((row["offset"], row["length"]))
        if run:
            yield from read(file, run)
            file.close()

    places = index.mapInArrow(found, "path string, offset bigint, length bigint")
    # Places are small beside their records: without a number, Spark would join them into a few tasks that read everything.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (places.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
            .mapInArrow(records, "page_id bigint, url string, payload binary, payload_bytes bigint, "
                                 "payload_digest string, record_type string, refers_to bigint"))


CAPTURE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])


def read(file: pa.NativeFile, run: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Read the records of a run of neighbouring places in one range read, and give them in batches of bounded size."""
    start, found, size = run[0][0], [], 0
    data = file.read_at(run[-1][0] + run[-1][1] - start, start)
    for at, length in run:
        record = zlib.decompress(data[at - start:at - start + length], GZIP)
        found.append(parsed(record.removesuffix(END.encode())))
        size += len(record)
        if size > READ_BYTES:
            yield pa.RecordBatch.from_pylist(found, CAPTURE)
            found, size = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found, CAPTURE)


def parsed(record: bytes) -> dict:
    header, _, block = record.partition(END.encode())
    http, _, payload = block.partition(END.encode())
    named = fields(header)
    number = lambda name: int(x) if (x := re.sub(r"<urn:page:|>", "", named.get(name, ""))) else None
    digest, revisit = named["warc-payload-digest"].removeprefix("sha1:"), named["warc-type"] == "revisit"
    if not revisit and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {named['warc-record-id']} does not match its digest")
    return {"page_id": number("warc-record-id"), "url": named.get("warc-target-uri"),
            "payload": None if revisit else payload, "payload_bytes": int(fields(http)["content-length"]),
            "payload_digest": digest, "record_type": named["warc-type"], "refers_to": number("warc-refers-to")}
