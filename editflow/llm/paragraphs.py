"""Removal of paragraphs and passages that repeat across documents.

Whole paragraphs are compared by MinHash banding, which also finds near copies. Passages inside
otherwise different paragraphs are found as exact runs of words (`passages`).

Every line with enough words is a paragraph, and so are neighbouring shorter lines together, up
to a blank or longer line. A paragraph's shingles get a MinHash signature,
cut into bands; paragraphs that agree in a band are candidates. The number of rows
in a band is tuned for high recall at the wanted similarity. Candidates are then
verified on their exact shingle sets, and verified links form clusters. The first
paragraph of each cluster, by document and place, stays and the others are removed.

Candidates link to the first of their bucket rather than all with each other, and the
clusters of these links are verified in groups of bounded size. Equal paragraphs within
a batch are represented by the first of them, so a passage with very many copies sends
few rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editflow.llm.components import components
from editflow.llm.jaccard import rolled_shingles, similar_links
from editflow.llm.passages import PLACE, Texts, fetched, marked_rows, open_blocks, powers, runs_seen_before
from editflow.llm.substrings import doubled
from editflow.llm.tables import WHITE_SPACE, WORD, settle


def band_rows(similarity: float, signature: int, recall: float) -> int:
    """The most rows a band may have so that this share of similar pairs agrees in some band."""
    rows = 1
    while (rows + 1 <= signature
           and 1 - (1 - similarity ** (rows + 1)) ** (signature // (rows + 1)) >= recall):
        rows += 1
    return rows


def signatures(shingles: np.ndarray, begins: np.ndarray, ends: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of each paragraph's shingles under each factor, one row for a paragraph.

    Paragraphs follow each other; ``begins`` and ``ends`` tell where the shingles of each start and end.
    """
    bounds = np.stack([begins, ends], axis=1).ravel()
    shingles = np.append(shingles[:bounds[-1]], np.uint64(0))
    return np.stack([np.minimum.reduceat(shingles * f, bounds)[::2] for f in factors], axis=1)


def paragraph_words(starts: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """The first word and the end of each paragraph with enough words, in order.

    ``starts`` holds the number of words before each line and before the end.
    """
    found, opened, counts = [], None, starts.tolist()
    for first, end in zip(counts, counts[1:]):
        if 0 < end - first < least_words:
            opened = first if opened is None else opened
            continue
        if opened is not None:
            found.append((opened, first))
            opened = None
        if end > first:
            found.append((first, end))
    if opened is not None:
        found.append((opened, counts[-1]))
    return [(first, end) for first, end in found if end - first >= least_words]


def line_parts(text: str, starts: np.ndarray, first: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Where the words from ``first`` up to ``end`` lie: line, and first character and end within the line."""
    lines = text.split("\n")
    for line in range(int(np.searchsorted(starts, first, side="right")) - 1, int(np.searchsorted(starts, end))):
        low, high = max(first - int(starts[line]), 0), min(end, int(starts[line + 1])) - int(starts[line])
        if low == 0 and high == starts[line + 1] - starts[line]:
            yield line, 0, len(lines[line])
        else:
            words = [m.span() for m in re.finditer(WORD, lines[line])]
            yield line, words[low][0], words[high - 1][1]


def repeated_words(texts: DataFrame, width: int = 5, percent: int = 80, least_words: int = 20,
                   signature: int = 48, recall: float = 0.995, passage_words: int = 50) -> DataFrame:
    """The words to remove, as `repeated_paragraphs` describes it: ``doc`` and ``found``, a list of ``first`` and ``end``
    (counted in words of the text), ``kept_doc_id`` and ``kept_line``.

    ``texts`` has ``doc_id`` (a bigint) and ``text``, neither null.
    """
    if least_words < width:
        raise ValueError("a paragraph needs the words of one shingle at least")
    rows = band_rows(percent / 100, signature, recall)
    bands = signature // rows
    factors = np.random.default_rng(11).integers(0, 1 << 63, rows * bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def units(texts: Texts) -> tuple[np.ndarray, ...]:
        """A row for each band of each paragraph, and one for all its words; equal paragraphs have bands once."""
        places = np.array([(n, first, end) for n, (low, high) in enumerate(zip(texts.first_lines, texts.first_lines[1:]))
                           for first, end in paragraph_words(texts.lines[low:high + 1], least_words)], np.int64).reshape(-1, 3)
        if not len(places):
            return (*(np.zeros(0, np.int64),) * 6, np.zeros(0, bool))
        owner, first, end = places.T
        power, inverse = powers(1 << (len(texts.hashed) - 1).bit_length())
        weighted = np.append(texts.hashed * power[:len(texts.hashed)], np.uint64(0))
        whole = doubled(np.add.reduceat(weighted, places[:, 1:].ravel())[::2] * inverse[first], (end - first).astype(np.uint64))
        new = np.sort(np.unique(whole, return_index=True)[1])
        least = signatures(rolled_shingles(texts.hashed, width), first[new], end[new] - width + 1, factors).reshape(-1, bands, rows)
        key = np.broadcast_to(np.arange(bands, dtype=np.uint64), least.shape[:2])
        for i in range(rows):
            key = doubled(least[:, :, i], key)
        unit = np.r_[np.repeat(new, bands), np.arange(len(places))]
        before = texts.begins[owner]
        return (np.r_[key.ravel(), whole].view(np.int64), np.zeros(len(unit), np.int64), owner[unit], (first - before)[unit],
                (before - end)[unit], texts.line(first, owner)[unit], np.arange(len(unit)) >= len(new) * bands)

    marked = marked_rows(texts, passage_words, units)
    number = F.xxhash64("doc_id", "first")
    links = marked.where("last < 0").select(number.alias("id"), F.xxhash64("kept.doc_id", "kept.first").alias("other"), "equal")
    places = (marked.where("last < 0").select(*PLACE).unionByName(marked.where("last < 0").select("kept.*"))
              .distinct().withColumn("id", number))
    # Of equal paragraphs the first stands for all, so only clusters with several texts need their sets.
    single = components(links.select("id", "other")).join(links.where("equal").select("id"), F.col("node") == F.col("id"), "left_anti")
    several = single.groupBy(F.col("component").alias("_component")).count().where("count > 1")
    clusters = settle(single.join(several, F.col("component") == F.col("_component"), "left_semi"))
    wanted = places.join(clusters, F.col("id") == F.col("node"), "left_semi").select("doc_id", "first", "last")
    found = fetched(texts, wanted.unionByName(open_blocks(marked)), passage_words, width)
    held = found.where("members is not null").select(number.alias("doc_id"), "members")
    near = similar_links(clusters, held, percent)
    groups = settle(components(links.where("equal").select(F.col("id").alias("doc_id"), "other").unionByName(near))
                    .join(places, F.col("node") == F.col("id")).select("component", *PLACE))
    firsts = groups.groupBy("component").agg(F.min(F.struct("doc_id", "first", "line")).alias("kept"))
    copies = (groups.join(firsts, "component").where("doc_id != kept.doc_id or first != kept.first")
              .select("doc_id", "first", (-F.col("last")).alias("end"), F.col("kept.doc_id").alias("kept_doc_id"),
                      F.col("kept.line").alias("kept_line")))
    return (copies.unionByName(runs_seen_before(marked, found, passage_words)).groupBy(F.col("doc_id").alias("doc"))
            .agg(F.collect_list(F.struct("first", "end", "kept_doc_id", "kept_line")).alias("found")))


def removed_parts(text: str, found: list[dict]) -> list[tuple[int, ...]]:
    """What to remove from a text, in order: line, start, end, and where the text that it repeats starts."""
    starts = np.cumsum([0, *(len(line.split()) for line in text.encode("utf-8", "replace").split(b"\n"))])
    merged: list[list[int]] = []
    for first, end, *kept in sorted(tuple(f.values()) for f in found):
        if first >= end or end > starts[-1]:
            continue
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end, *kept])
    return [(*part, *kept) for first, end, *kept in merged for part in line_parts(text, starts, first, end)]


def known_texts(docs: DataFrame) -> DataFrame:
    """The texts that have an id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")


def repeated_paragraphs(docs: DataFrame, width: int = 5, percent: int = 80, least_words: int = 20,
                        signature: int = 48, recall: float = 0.995, passage_words: int = 50) -> DataFrame:
    """What to remove, a row for each line or part of one: ``doc_id``, ``line`` (from 0), ``start``, ``end``,
    ``kept_doc_id`` and ``kept_line``, where the text that it repeats starts.

    ``start`` and ``end`` count the characters of the line. Two paragraphs of at least ``least_words``
    words link if they share ``percent`` of the ``width``-word shingles of both. Within any lines, runs of
    ``passage_words`` words or more that were seen earlier are removed over their full length. What repeats
    within one document is removed as well.
    Null and empty texts have no paragraphs. Ids are taken to be unique, so rows that repeat
    one lose the same lines; rows without an id are left alone. Other columns are ignored.
    """
    texts = known_texts(docs)
    words = repeated_words(texts, width, percent, least_words, signature, recall, passage_words)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *part) for doc, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found")))
                    for doc in (doc.as_py(),) for part in removed_parts(text.as_py(), found.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "line", "start", "end", "kept_doc_id", "kept_line"])

    return (texts.join(words, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "found")
            .mapInArrow(parts, "doc_id bigint, line bigint, start bigint, end bigint, kept_doc_id bigint, kept_line bigint"))


def without_repeated_paragraphs(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with repeated paragraphs and passages removed from their texts, in the same columns.

    A line that loses all its words goes with its line break. ``n_chars``, where there is such a
    column, follows the new text. Every row stays, if with an empty text.
    """
    removed = repeated_words(known_texts(docs), **settings).select(F.col("doc").alias("_id"), F.col("found").alias("_found"))
    whole = docs.select(F.struct("*").alias("_doc")).join(removed, F.col("_doc.doc_id").cast("long") == F.col("_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("_text").to_pylist(), batch.column("_found")):
                if text is not None and found.is_valid:
                    lines: list[str | None] = text.split("\n")
                    for line, start, end, *_ in reversed(removed_parts(text, found.as_py())):
                        left = lines[line][:start] + lines[line][end:]
                        lines[line] = left if left.strip(WHITE_SPACE) else None
                    text = "\n".join(line for line in lines if line is not None)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(texts, pa.string())], ["_doc", "_text"])

    rows = whole.select("_doc", F.col("_doc.text").alias("_text"), "_found")
    changed = rows.mapInArrow(cut, StructType([rows.schema["_doc"], rows.schema["_text"]]))
    columns = {c: F.col("_doc")[c] for c in docs.columns} | {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("_text").eqNullSafe(F.col("_doc.text")), F.col("_doc.n_chars")).otherwise(
            F.char_length("_text")).cast(docs.schema["n_chars"].dataType)
    return changed.select(*(c.alias(name) for name, c in columns.items()))
