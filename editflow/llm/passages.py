"""Runs of words that an earlier text, or an earlier place of the same text, already holds.

Line breaks, white space and the case of A-Z play no part, so a passage is found inside
otherwise different lines and however it is wrapped.

Every run of the wanted length has an anchor, the start of the smallest name of a few words
in it. Neighbouring runs with the same anchor form a block, and only blocks are shuffled.
A block equal to an earlier one repeats whole. Blocks that share an anchor's name but
differ are compared run by run. Names are 64-bit hashes.

Texts are read twice: `marked_rows` finds the blocks, and `fetched` gets what must be compared
run by run. Both take what else the caller looks for in the same texts, so that it needs no passes
of its own. Rows that meet within a chunk of texts are settled there, and only the first of them goes
to the shuffle under its key: a passage with very many copies sends one row for each chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editflow.llm.jaccard import packed, rolled_shingles
from editflow.llm.substrings import doubled
from editflow.llm.tables import WHITE_SPACE, settle

ANCHOR_WORDS = 16
POSITION_BITS = 30
CHUNK_BYTES = 1 << 21
PIECE_BYTES = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
GAP = re.compile(rb"[\x20\x09-\x0D]")


def letter_values() -> np.ndarray:
    """A random number for each byte: zero for white space, the same for a letter in both cases."""
    values = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(WHITE_SPACE.encode())] = 0
    return values


LETTERS = letter_values()


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of FACTOR and their inverses, modulo 2^64."""
    return tuple(np.cumprod(np.full(size, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, A-Z in lower case, and the byte that it starts at."""
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        gap = GAP.search(data, at + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        letters = LETTERS[np.frombuffer(data, np.uint8, end - at, at)]
        inside = letters != 0
        inside[1:] &= letters[:-1] == 0
        first = np.flatnonzero(inside)
        if len(first):
            power, inverse = powers(1 << (len(letters) - 1).bit_length())
            letters *= power[:len(letters)]
            found = np.add.reduceat(letters, first) * inverse[first]
            found ^= found >> np.uint64(32)
            found *= np.uint64(0xD6E8FEB86659FD93)
            hashes.append(found ^ (found >> np.uint64(29)))
            starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


class Texts(NamedTuple):
    """Some texts of a batch, in order of their ids, joined."""
    rows: np.ndarray  #: their rows in the batch
    docs: np.ndarray  #: their ids
    hashed: np.ndarray  #: the hash of each word
    begins: np.ndarray  #: the words before each text
    ends: np.ndarray  #: the words up to the end of each text
    lines: np.ndarray  #: the words before each line, and before the end
    first_lines: np.ndarray  #: the lines before each text, and before the end

    def line(self, words: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The lines, counted within their texts, that hold these words."""
        return np.searchsorted(self.lines, words, side="right") - 1 - self.first_lines[owners]


def text_chunks(batch: pa.RecordBatch) -> Iterator[Texts]:
    """The texts of a batch with ``doc_id`` and ``text``, a few megabytes at a time."""
    ids, texts = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text").cast(pa.binary())
    order = np.argsort(ids, kind="stable")
    taken, size = [], 0
    for n, row in enumerate(order, 1):
        taken.append(texts[row].as_py())
        size += len(taken[-1])
        if size >= CHUNK_BYTES or n == len(order):
            data = b"\n".join(taken)
            hashed, starts = hashed_words(data)
            breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
            lines = np.r_[0, np.searchsorted(starts, breaks), len(hashed)]
            first_lines = np.cumsum([0, *(t.count(b"\n") + 1 for t in taken)])
            rows = order[n - len(taken):n]
            yield Texts(rows, ids[rows], hashed, lines[first_lines[:-1]], lines[first_lines[1:]], lines, first_lines)
            taken, size = [], 0


def run_names(hashed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The names of all runs of ANCHOR_WORDS words and of ``length`` words, by start."""
    names, n, short = hashed, 1, hashed
    while 2 * n <= length:
        names, n = doubled(names[:-n], names[n:]), 2 * n
        if n == ANCHOR_WORDS:
            short = names
    return short, doubled(names[:len(hashed) - length + 1], names[length - n:])


def blocks_of(hashed: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The blocks of joined texts: anchor's name, own name, and where their first and last run start.

    ``ends`` holds for each word the end of its text; no run crosses it.
    """
    if len(hashed) < length:
        return (np.zeros(0, np.int64),) * 4
    short, names = run_names(hashed, length)
    top = np.uint64((1 << POSITION_BITS) - 1)
    # The smallest name wins, and the last place among equals.
    least, n, reach = (short & ~top) | (top - np.arange(len(short), dtype=np.uint64)), 1, length - ANCHOR_WORDS + 1
    while 2 * n <= reach:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    least = np.minimum(least[:len(names)], least[reach - n:])
    starts = np.flatnonzero(np.arange(len(names)) + length <= ends[:len(names)])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    anchors = (top - (least[starts] & top)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1)) + 1
    first, last, anchor = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]], anchors[np.r_[0, new]]
    shape = ((last - first) << 32 | (anchor - first)).astype(np.uint64)
    return short[anchor].view(np.int64), doubled(doubled(names[first], names[last]), shape).view(np.int64), first, last


#: What is looked for in texts: blocks of runs, and units of the caller's own, whose ``last`` is below zero.
ROW = "key bigint, name bigint, doc_id bigint, first int, last int, line int, again boolean, equal boolean, of_last int"
PLACE = ("doc_id", "first", "last", "line")
MET = ("doc_id bigint, first int, last int, line int, kept_doc_id bigint, kept_first int, kept_last int, kept_line int, "
       "again boolean, equal boolean")


def settled_rows(texts: Texts, key: np.ndarray, name: np.ndarray, owner: np.ndarray, first: np.ndarray, last: np.ndarray,
                 line: np.ndarray, equal: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle. One that equals an earlier row in ``key`` and ``name`` names that row's place instead."""
    _, index, inverse = np.unique(key ^ (name * np.int64(0x632BE59BD9B4E019)), return_index=True, return_inverse=True)
    of = index[inverse]
    again, doc, of_last = of != np.arange(len(of)), texts.docs[owner], last[of]
    place = doubled(first.astype(np.uint64), doc.view(np.uint64))
    keep = ~again
    pairs = np.flatnonzero(again & (place != place[of]))
    # Units that meet under several keys need one link.
    kind = np.uint64(2) * (last[pairs] < 0) + equal[pairs]
    keep[pairs[np.unique(doubled(doubled(place[pairs], place[of[pairs]]), kind), return_index=True)[1]]] = True
    # Neighbouring copies of one block, as in a text that repeats a word, become one row.
    copies = np.flatnonzero(keep & again & (last >= 0))
    if len(copies):
        joined = ((np.diff(of[copies]) == 0) & (np.diff(owner[copies]) == 0)
                  & (first[copies[1:]] == last[copies[:-1]] + 1))
        begin = np.flatnonzero(np.r_[True, ~joined])
        end = np.r_[begin[1:] - 1, len(copies) - 1]
        keep[copies] = False
        keep[copies[begin]] = True
        last = last.copy()
        last[copies[begin]] = last[copies[end]]
    key = np.where(again, doc[of], key)
    name = np.where(again, first[of] << 32 | line[of], name)
    columns = (key, name, doc, first.astype(np.int32), last.astype(np.int32), line.astype(np.int32), again, equal,
               np.where(again, of_last, 0).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], [c.split()[0] for c in ROW.split(", ")])


def met_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key``, ``name`` and place, those that meet others, each with the first place of its name.

    Only the first row of the last name is held from batch to batch, however many rows share a key.
    """
    held, told = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([held, batch]) if held else batch
        key, name, doc, first, last, line, again, equal, of_last = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new_key = np.r_[True, key[1:] != key[:-1]]
        new_name = new_key | np.r_[True, name[1:] != name[:-1]]
        starts = np.flatnonzero(new_name)
        of = starts[np.cumsum(new_name) - 1]
        keep = again | (doc != doc[of]) | (first != first[of])
        # The first row of a name stays if its key has another name, before or after it.
        differs = ~new_key[starts]
        keep[starts] |= differs | np.r_[differs[1:], False]
        told_now = keep[starts[-1]] or (told and starts[-1] == 0)
        if held and told:
            keep[0] = False
        held, told = batch.slice(starts[-1], 1), told_now
        if keep.any():
            kept = (np.where(again, key, doc[of]), np.where(again, name >> 32, first[of]).astype(np.int32),
                    np.where(again, of_last, last[of]), np.where(again, name & 0x7FFFFFFF, line[of]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (doc, first, last, line, *kept, again, equal)],
                                             [c.split()[0] for c in MET.split(", ")])


def marked_rows(texts: DataFrame, length: int, units: Callable[[Texts], tuple[np.ndarray, ...]] | None = None) -> DataFrame:
    """Blocks and units that meet others: their place, ``kept`` (the first place that is equal), ``again`` and ``equal``.

    ``units`` returns further rows for some texts: key, name, text, first, last (below zero), line and whether
    those with the same key are equal. Blocks with ``kept`` at their own place differ from others of their key.
    """
    if length < 2 * ANCHOR_WORDS:
        raise ValueError(f"length must be at least {2 * ANCHOR_WORDS} words")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in (chunk for batch in batches for chunk in text_chunks(batch)):
            key, name, first, last = blocks_of(found.hashed, np.repeat(found.ends, found.ends - found.begins), length)
            owner = np.searchsorted(found.ends, first, side="right")
            before = found.begins[owner]
            columns = key, name, owner, first - before, last - before, found.line(first, owner), np.zeros(len(key), bool)
            if units:
                columns = tuple(np.concatenate(c) for c in zip(columns, units(found)))
            if len(columns[0]):
                yield settled_rows(found, *columns)

    sorted_rows = texts.mapInArrow(rows, ROW).repartition("key").sortWithinPartitions("key", "name", "doc_id", "first")
    kept = F.struct(*(F.col(f"kept_{c}").alias(c) for c in PLACE))
    return settle(sorted_rows.mapInArrow(met_rows, MET).select(*PLACE, kept.alias("kept"), "again", "equal"))


def open_blocks(marked: DataFrame) -> DataFrame:
    """The places of blocks to compare run by run: only the first of equal blocks can hold a run's earliest copy,
    or a run that repeats part of another block."""
    return marked.where("last >= 0 and not again and doc_id = kept.doc_id and first = kept.first").select("doc_id", "first", "last")


def fetched(texts: DataFrame, wanted: DataFrame, length: int, width: int = 5) -> DataFrame:
    """What must be compared of the places ``wanted``: ``key``, ``doc_id``, ``first``, ``line`` and ``members``.

    A block gives a row with its name as the key for each run. A unit of words from ``first`` up to
    minus ``last`` gives one row, with its packed set of ``width``-word shingles as ``members``.
    """
    wanted = wanted.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("first", "last")).alias("places"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in ((b, chunk) for b in batches for chunk in text_chunks(b)):
            places = batch.column("places").take(pa.array(found.rows))
            owner = np.repeat(np.arange(len(found.rows)), places.value_lengths().to_numpy())
            first, last = (places.flatten().field(c).to_numpy().astype(np.int64) for c in (0, 1))
            first = first + found.begins[owner]
            block = last >= 0
            counts = (last + found.begins[owner] - first + 1)[block]
            run = np.arange(counts.sum()) + np.repeat(first[block] - np.cumsum(counts) + counts, counts)
            run_owner = np.repeat(owner[block], counts)
            fits = run + length <= found.ends[run_owner]  # another row with this id may have another text
            run, run_owner = run[fits], run_owner[fits]
            names = run_names(found.hashed, length)[1][run] if len(run) else np.zeros(0, np.uint64)
            end = found.begins[owner] - last
            unit = ~block & (end <= found.ends[owner])
            shingles = rolled_shingles(found.hashed, width) if unit.any() else None
            members = [packed(np.unique(shingles[a:b - width + 1])) for a, b in zip(first[unit].tolist(), end[unit].tolist())]
            word, owner = np.r_[run, first[unit]], np.r_[run_owner, owner[unit]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[names, np.zeros(len(members), np.uint64)].view(np.int64)), pa.array(found.docs[owner]),
                 pa.array((word - found.begins[owner]).astype(np.int32)), pa.array(found.line(word, owner).astype(np.int32)),
                 pa.array([None] * len(run) + members, pa.binary())],
                ["key", "doc_id", "first", "line", "members"])

    return settle(texts.join(wanted, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "places")
                  .mapInArrow(rows, "key bigint, doc_id bigint, first int, line int, members binary"))


def runs_seen_before(marked: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Words in runs found earlier, as `repeated_runs` returns them, from its two passes over the texts."""
    repeats = "(doc_id != kept.doc_id or first != kept.first)"
    blocks = marked.where(f"last >= 0 and {repeats}").select("doc_id", "first", "last", "kept", "again")
    # A block settled in its chunk repeats what the first of that chunk repeats.
    earlier = blocks.where("not again").select(F.col("doc_id").alias("_doc"), F.col("first").alias("_first"), F.col("kept").alias("_kept"))
    copies = (blocks.where("again").join(earlier, (F.col("kept.doc_id") == F.col("_doc")) & (F.col("kept.first") == F.col("_first")), "left")
              .withColumn("kept", F.coalesce("_kept", "kept")))
    whole = [b.select("doc_id", "first", "last", "kept.doc_id", "kept.first", "kept.line")
             .toDF("doc_id", "first", "last", "kept_doc_id", "kept_first", "kept_line") for b in (blocks.where("not again"), copies)]
    partly = (found.where("members is null").withColumn("kept", F.min(F.struct("doc_id", "first", "line")).over(Window.partitionBy("key")))
              .where(repeats).select("doc_id", "first", F.col("first").alias("last"), F.col("kept.doc_id").alias("kept_doc_id"),
                                     F.col("kept.first").alias("kept_first"), F.col("kept.line").alias("kept_line")))
    own = F.when(F.col("doc_id") == F.col("kept_doc_id"), F.col("kept_first") + length)
    return whole[0].unionByName(whole[1]).unionByName(partly).select(
        "doc_id", F.greatest("first", own).alias("first"), (F.col("last") + length).alias("end"), "kept_doc_id", "kept_line")


def repeated_runs(texts: DataFrame, length: int = 50) -> DataFrame:
    """Words that lie in a run of ``length`` words found earlier: ``doc_id``, ``first``, ``end``, ``kept_doc_id``, ``kept_line``.

    ``texts`` has ``doc_id`` (a bigint) and ``text``, neither null. Earlier is a smaller id, or further ahead in
    the same text. ``first`` and ``end`` count the words of the text; rows may overlap. ``kept_line`` is where the
    earliest copy starts; of a text that repeats itself without a break, its first run stays.
    """
    marked = marked_rows(texts, length)
    return runs_seen_before(marked, fetched(texts, open_blocks(marked), length), length)
