"""Resampling a corpus towards a target: drawing the documents whose n-grams look like it.

All runs of one to three words are hashed into buckets. A bucket's gain is the logarithm
of how much more often it occurs in the target than in the corpus, and a document's weight
is the sum of the gains of its n-grams. With Gumbel noise on top, the highest scores are
a sample without replacement in proportion to the weights' exponentials.

Each task turns its texts into n-grams in batches. An open-addressed table of NumPy arrays
gives every n-gram of a batch a slot, keyed by xxhash64. Words are told apart by their
bytes and n-grams by their words, so equal keys alone never join two of them. A slot stores
the n-gram's bucket and count. Counting adds up slots; scoring gathers the gain of each
occurrence's slot.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from editflow.llm.tables import settle

#: Lower-cases A to Z, and puts a space for every ASCII character but letters and digits.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Words that a task puts into one table of n-grams at most, unless one text alone holds more.
BATCH_WORDS = 1 << 15
#: Different words that a task remembers before it starts anew.
MOST_WORDS = 1 << 20
SPACE_CRC = crc32(b" ")
#: The five constants of xxhash64.
PRIMES = tuple(map(np.uint64, (11400714785074694791, 14029467366897019727, 1609587929392839161,
                               9650029242287828579, 2870177450012600261)))


def rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(lanes: list[np.ndarray]) -> np.ndarray:
    """xxhash64 of rows of up to three 64-bit numbers, one array for each column."""
    one, two, three, four, five = PRIMES
    state = np.full(len(lanes[0]), five + np.uint64(8 * len(lanes)))
    for lane in lanes:
        state = rotated(state ^ rotated(lane * two, 31) * one, 27) * one + four
    state = (state ^ state >> np.uint64(33)) * two
    state = (state ^ state >> np.uint64(29)) * three
    return state ^ state >> np.uint64(32)


def interned(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Give equal rows of ``columns`` one slot each, in an open-addressed table at most half full.

    Returns the slot of each row, and for each slot a row that stands for it, or -1. A row
    goes to the slot that its key names, or to the next one that is free or holds its equal.
    """
    mask = (1 << max(1, (2 * len(keys) - 1).bit_length())) - 1
    holder = np.full(mask + 1, -1)
    slots = (keys & np.uint64(mask)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        at = slots[left]
        free = holder[at] < 0
        holder[at[free]] = left[free]
        held = holder[at]
        other = keys[held] != keys[left]
        for column in columns:
            other |= column[held] != column[left]
        left = left[other]
        slots[left] = slots[left] + 1 & mask
    return slots, holder


def zero_bytes(levels: int) -> list[np.ndarray]:
    """Tables that append 1, 2, 4, ... zero bytes to what a crc32 has read, by the four bytes of its state."""
    ones = 0xFFFFFFFF
    tables = [np.array([[crc32(b"\0", value << 8 * k ^ ones) ^ ones for value in range(256)] for k in range(4)], np.int64)]
    while len(tables) < levels:
        tables.append(looked_up(tables[-1], tables[-1]))
    return tables


def looked_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


class Words(dict):
    """Numbers for words by their bytes, and what n-grams need of each word."""

    def __init__(self) -> None:
        # Numbers start at 1, so that the arrays are never empty.
        self.hashes, self.crcs, self.spaced, self.sizes = (array(kind, [0]) for kind in "Qqqq")
        self.zeros = zero_bytes(32)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxh64_intdigest(word))
        self.crcs.append(crc32(word))
        self.spaced.append(crc32(word, SPACE_CRC))
        self.sizes.append(len(word) + 1)
        return number

    def joined_crc(self, columns: list[np.ndarray]) -> np.ndarray:
        """The crc32 of n-grams, given the numbers of their words, one space between two."""
        crc = np.frombuffer(self.crcs, np.int64)[columns[0]]
        for column in columns[1:]:
            sizes = np.frombuffer(self.sizes, np.int64)[column]
            for level in range(int(sizes.max(initial=0)).bit_length()):
                longer = np.flatnonzero(sizes >> level & 1)
                crc[longer] = looked_up(self.zeros[level], crc[longer])
            crc ^= np.frombuffer(self.spaced, np.int64)[column]
        return crc


class NGrams(NamedTuple):
    """The n-grams of one length in a batch of texts, by occurrence and by slot."""

    text: np.ndarray  # of each occurrence
    slot: np.ndarray
    bucket: np.ndarray  # of each slot
    count: np.ndarray


def ngrams_of(texts: list[list[bytes]], words: Words, buckets: int, longest: int) -> Iterator[NGrams]:
    """All runs of 1 to ``longest`` words within each text; slots without one have a count of 0."""
    numbers = np.fromiter(map(words.__getitem__, chain.from_iterable(texts)), np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    hashes = np.frombuffer(words.hashes, np.uint64)[numbers]
    for size in range(1, longest + 1):
        first = np.flatnonzero(owner[size - 1:] == owner[:max(0, len(owner) - size + 1)])
        columns = [numbers[first + i] for i in range(size)]
        slot, holder = interned(xxhash64([hashes[first + i] for i in range(size)]), columns)
        used = np.flatnonzero(holder >= 0)
        bucket = np.zeros(len(holder), np.int64)
        bucket[used] = words.joined_crc([column[holder[used]] for column in columns]) % buckets
        yield NGrams(owner[first], slot, bucket, np.bincount(slot, minlength=len(holder)))


def word_batches(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of texts, lower case, in batches of bounded size; null has none."""
    texts, size = [], 0
    for text in column:
        texts.append((text.as_py() or b"").translate(WORD_BYTES).split())
        size += len(texts[-1])
        if size >= BATCH_WORDS:
            yield texts
            texts, size = [], 0
    yield texts


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> list[int]:
    """How many n-grams of all texts fall into each bucket. Only these sums reach the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(buckets, np.int64), Words()
        for batch in batches:
            for texts in word_batches(batch.column("text")):
                for grams in ngrams_of(texts, words, buckets, longest):
                    total += np.bincount(grams.bucket, grams.count, buckets).astype(np.int64)
                if len(words) > MOST_WORDS:
                    words = Words()
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    texts = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    sums = texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for row in sums.collect():  # at most ``buckets`` rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int], scale: int = 1000) -> list[int]:
    """How much more of the target than of the corpus falls into each bucket: ``scale`` times the logarithm
    of the ratio of shares, each count raised by one, rounded down."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(scale * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def weighed(docs: DataFrame, gains: list[int], longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (n-grams) and ``weight``, the sum of their gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "n_features", "weight"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, words = np.array(shared.value, np.int64), Words()
        for batch in batches:
            start = 0
            for texts in word_batches(batch.column("text")):
                features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for grams in ngrams_of(texts, words, len(gain), longest):
                    features += np.bincount(grams.text, minlength=len(texts))
                    weight += np.bincount(grams.text, gain[grams.bucket][grams.slot], len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array(features), pa.array(weight)], names)
                start += len(texts)
                if len(words) > MOST_WORDS:
                    words = Words()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scored, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, 1 for the first row by ``order``, without any task seeing all rows.

    Rows are sorted into ranges and stored; then the sizes of the ranges before its own, one
    number for each, move a row's place within its range.
    """
    within = F.monotonically_increasing_id()  # the range in the bits from 33 on, below them the row's place there
    stored = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", within))
    part = F.shiftright("_at", 33).alias("part")
    sizes = sorted(stored.groupBy(part).count().collect())
    before = dict(zip([row["part"] for row in sizes], accumulate([row["count"] for row in sizes], initial=0)))
    offsets = rows.sparkSession.createDataFrame([*before.items()], "_part bigint, _before bigint")
    return (stored.join(F.broadcast(offsets), F.shiftright("_at", 33) == F.col("_part"))
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_at", "_part", "_before"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
              longest: int = 3, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble ``target``, a table of texts.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` (its n-grams),
    ``weight``, ``score`` (weight plus noise that depends on ``seed`` and the id alone) and
    ``rank``, from 1 for the highest score among the drawn, null for all others. Documents
    with fewer than ``least_words`` words are never drawn. Equal scores go by id.

    A word is a run of ASCII letters and digits and of any other characters beyond ASCII. A
    null or empty text has no n-grams and weight 0. Repeated rows are drawn each for
    itself, a null id has noise of its own and goes first among equals, empty tables are
    allowed on both sides, and other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = settle(weighed(docs, gains, longest).withColumn("score", F.col("weight") + noise))
    long = F.col("n_words") >= least_words
    drawn = scored.where(long).count() * percent // 100
    return (numbered(scored, long.desc(), F.col("score").desc(), F.col("doc_id").asc())
            .withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place"))
