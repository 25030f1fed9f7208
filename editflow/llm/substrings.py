"""Exact removal of repeated byte strings by prefix doubling on sampled positions.

A byte is removed if it lies in a string of ``length`` bytes that also starts earlier.
Prefix doubling names the strings at all positions: the name of 2n bytes comes from
the names of two neighbouring strings of n bytes. Names are hashes, so tasks make them
where the text lies, and Spark sorts positions by name to find those that repeat.
Positions with a unique name leave at once. Two rounds need sorting:

1. Every string of ``length`` bytes has an anchor, the start of the smallest short name in
   it. Neighbouring strings with the same anchor form a block, and only blocks are
   sorted: one row for about 40 bytes. A block equal to an earlier one repeats whole. A
   block whose anchor's name is unique holds nothing that repeats.
2. Blocks that share an anchor's name but differ are compared string by string, as
   bytes, among the blocks of that name.

Equal blocks within a batch of documents are settled before the shuffle, so a text with
very many copies sends few rows. Where very many different blocks share a name, each of
their strings is sent by its own hash, so the work grows with the blocks alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editflow.llm.tables import settle

SHORT = 24  # bytes of an anchor's name
POSITION_BITS = 28
CHUNK_BYTES = 1 << 20
#: Most different blocks of one anchor name that go to one task as a whole.
GROUP_BLOCKS = 5_000
LETTERS = np.random.default_rng(20260101).integers(0, 1 << 63, 256, dtype=np.uint64)


def doubled(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The names of two strings together."""
    name = (left ^ (right * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return name ^ (name >> np.uint64(32))


def blocks_of(text: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The blocks of joined documents: where strings start, first and last, and two names.

    ``ends`` holds for each byte the end of its document; no string crosses it.
    """
    names = {1: LETTERS[text]}
    for n in (1, 2, 4, 8, 16, 32):
        names[2 * n] = doubled(names[n][:-n], names[n][n:])
        if n < 8:
            del names[n]
    short = doubled(names[16][:len(text) - SHORT + 1], names[8][16:16 + len(text) - SHORT + 1])
    top = np.uint64((1 << POSITION_BITS) - 1)
    # The smallest name wins, and the last place among equals.
    least = (short & ~top) | (top - np.arange(len(short), dtype=np.uint64))
    reach, width = length - SHORT + 1, 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[:len(least)])
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("first", "last", "anchor", "key", "name")}
    anchors = (top - (least[starts] & top)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1)) + 1
    first, last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]]
    anchor = anchors[np.r_[0, new]]
    long, end = names[64], last + length - 64
    shape = ((last - first) << 8 | (anchor - first)).astype(np.uint64)
    name = doubled(long[end], shape)
    steps = -(-(2 * length - SHORT) // 64) - 1  # so many that the names leave no gap in the longest block
    for i in range(steps):
        name = doubled(long[first + (end - first) * i // steps], name)
    return {"first": first, "last": last, "anchor": anchor, "name": name.view(np.int64),
            "key": (short[anchor] >> np.uint64(20)).view(np.int64)}


def document_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents in chunks of about a megabyte, ids beside texts, in order of ids within a chunk."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for n, (doc, text) in enumerate(zip(batch.column("id"), batch.column("text")), 1):
            data = (text.as_py() or "").encode("utf-8", "replace")
            ids.append(doc.as_py())
            texts.append(data)
            size += len(data)
            if size >= CHUNK_BYTES or n == batch.num_rows:
                order = sorted(range(len(ids)), key=ids.__getitem__)
                yield np.array([ids[i] for i in order], np.int64), [texts[i] for i in order]
                ids, texts, size = [], [], 0


def texts_by_id(docs: DataFrame) -> DataFrame:
    """The texts that have an id. All joins take this same frame, so that Spark shuffles the texts only once."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier: ``doc_id``, ``first``, ``last``.

    Earlier is a smaller id, or the same document further ahead. Rows may overlap.
    """
    if length < 88 or length > 128:
        raise ValueError("length must be from 88 to 128 bytes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_chunks(batches):
            sizes = np.array([len(t) for t in texts])
            if sizes.sum() < length:
                continue
            at = np.cumsum(sizes)
            text = np.frombuffer(b"".join(texts), np.uint8)
            found = blocks_of(text, np.repeat(at, sizes), length)
            doc = np.searchsorted(at, found["first"], side="right")
            offset = found["first"] - (at - sizes)[doc]
            place = offset << 16 | (found["last"] - found["first"]) << 8 | (found["anchor"] - found["first"])
            # Of equal blocks in the chunk only the first is still open.
            again = np.ones(len(place), bool)
            again[np.unique(found["name"], return_index=True)[1]] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["key"]), pa.array(found["name"]), pa.array(ids[doc]), pa.array(place), pa.array(again)],
                ["key", "name", "doc_id", "place", "again"])

    texts = texts_by_id(docs)
    rows = texts.mapInArrow(blocks, "key bigint, name bigint, doc_id bigint, place bigint, again boolean")
    same_key = Window.partitionBy("key")
    nth = F.row_number().over(Window.partitionBy("key", "name").orderBy("doc_id", "place"))
    # Blocks known to repeat need no sorting: a key of their own for each spreads them.
    spread = F.when(F.col("again"), F.xxhash64("doc_id", "place")).otherwise(F.col("key"))
    # One shuffle by key serves both windows.
    marked = (rows.withColumn("key", spread).repartition("key").withColumn("nth", nth)
              .withColumns({"kinds": F.count_if((F.col("nth") == 1) & ~F.col("again")).over(same_key)})
              .where((F.col("nth") > 1) | F.col("again") | (F.col("kinds") > 1)))
    marked = settle(marked.select("doc_id", "place", "key", "kinds",
                                  (F.col("again") | (F.col("nth") > 1)).alias("repeats")))
    first = F.shiftright("place", 16)
    whole = marked.where("repeats").select("doc_id", first.alias("first"),
                                           (first + F.shiftright("place", 8).bitwiseAND(255)).alias("last"))

    # The other blocks fetch their bytes.
    open_blocks = (marked.where("not repeats").groupBy(F.col("doc_id").alias("id"))
                   .agg(F.collect_list(F.struct("place", "key", "kinds")).alias("blocks")))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(*(batch.column(c) for c in ("id", "text", "blocks"))):
                doc, data, found = doc.as_py(), text.as_py().encode("utf-8", "replace"), found.as_py()
                rows = []
                for b in found:
                    first = b["place"] >> 16
                    block = data[first:first + (b["place"] >> 8 & 255) + length]
                    if b["kinds"] <= GROUP_BLOCKS:
                        rows.append((b["key"], doc, first, block))
                        continue
                    for i in range(len(block) - length + 1):
                        string = block[i:i + length]
                        rows.append((int.from_bytes(blake2b(string, digest_size=8).digest(), signed=True), doc, first + i, string))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "doc_id", "first", "data"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, set()
        for batch in batches:
            found = []
            for key, doc, first, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != group:
                    group, seen = key, set()
                start = None
                for i in range(len(data) - length + 1):
                    string = data[i:i + length]
                    repeats = string in seen
                    seen.add(string)
                    if repeats and start is None:
                        start = i
                    if start is not None and not repeats:
                        found.append((doc, first + start, first + i - 1))
                        start = None
                if start is not None:
                    found.append((doc, first + start, first + len(data) - length))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "first", "last"])

    partly = (texts.join(open_blocks, "id").select("id", "text", "blocks")
              .mapInArrow(contexts, "key bigint, doc_id bigint, first bigint, data binary")
              .repartition("key").sortWithinPartitions("key", "doc_id", "first")
              .mapInArrow(compared, "doc_id bigint, first bigint, last bigint"))
    return whole.unionByName(partly)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated strings: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary).

    A null text counts as empty, and texts below ``length`` bytes stay whole. Ids are
    taken to be unique: rows that repeat one also share what is removed. A row without an
    id is neither compared nor changed. Other columns are ignored.
    """
    spans = (repeated_spans(docs, length).groupBy(F.col("doc_id").alias("id"))
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, rows = 0, 0, []
            for n, (text, spans) in enumerate(zip(batch.column("text"), batch.column("spans")), 1):
                data = (text.as_py() or "").encode("utf-8", "replace")
                kept, at, merged = [], 0, []
                for first, last in sorted((s["first"], s["last"] + length) for s in spans.as_py() or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last)
                    else:
                        merged.append([first, last])
                for first, last in merged:
                    kept.append(data[at:first])
                    at = last
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(merged), kept))
                size += len(data)
                if size >= 4 * CHUNK_BYTES or n == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(start, len(rows)), *(pa.array(c) for c in zip(*rows))],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
                    start, size, rows = n, 0, []

    def without_spans(texts: DataFrame) -> DataFrame:
        id_type = texts.schema["id"].dataType.simpleString()
        return texts.select("id", "text", "spans").mapInArrow(
            cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

    known = without_spans(texts_by_id(docs).join(spans, "id", "left"))
    nameless = (docs.where(F.col("doc_id").cast("long").isNull())
                .select(F.col("doc_id").alias("id"), "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")))
    return known.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).unionByName(without_spans(nameless))
