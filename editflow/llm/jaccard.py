"""Exact Jaccard join of word shingle sets, and the groups that its links form.

The join is size-aware. Two sets of given sizes are similar if they share enough
members, so small sets list all their subsets of just that size and meet in a common
one, which proves the link. The number of subsets explodes with the size, so larger
sets are matched by scanning inverted lists instead. The boundary between both is
where a set's subsets begin to cost more rows than its lists.

Lists need only a prefix of each set: with the members in one global order, similar sets
share one of their first few. Members that very many documents have come last in that
order. Sets that meet in a list are first compared by bitmaps: the bits in which two
bitmaps differ never outnumber the members in which the sets differ, so this drops no
link. What passes forms small clusters, and each cluster counts shared members exactly
by scanning the inverted lists of its own sets.

Members are 64-bit hashes of shingles. To save disk, stored sets keep the upper 48 bits: only
sets within a cluster are compared by them, where two of a thousand members each share one by
chance in one of 10^8 pairs. Small sets, whose subsets meet across all documents, are kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editflow.llm.components import components
from editflow.llm.tables import settle

MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Members of more sampled sets than this count as frequent; only their order depends on it.
FREQUENT_SETS, FREQUENT_MOST = 5, 200_000
#: Most sets that a task compares with each other at once, twice over.
BLOCK_SETS = 2_000


class WordHashes(dict):
    """A 64-bit hash for each word, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles, A-Z in lower case.

    A text with fewer words than ``width`` has one shingle of all its words; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return hashed_shingles(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), width)


def hashed_shingles(hashed: np.ndarray, width: int) -> np.ndarray:
    """The sorted hashes of the distinct shingles of one or more words, given by their hashes."""
    return np.unique(rolled_shingles(hashed, min(width, len(hashed))))


def rolled_shingles(hashed: np.ndarray, width: int) -> np.ndarray:
    """The hash of the shingle that starts at each word."""
    out = np.full(len(hashed) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashed[i:len(hashed) - width + 1 + i]) * MIXER
        out ^= out >> np.uint64(29)
    return out


def packed(members: np.ndarray) -> bytes:
    """Sorted members in six bytes each."""
    return members.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(stored: bytes) -> np.ndarray:
    """Packed members, in the same order, with their lower bits zero."""
    members = np.zeros((len(stored) // 6, 8), np.uint8)
    members[:, 2:] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return members.view(np.uint64).ravel()


def least_shared(a: int, b: int, percent: int) -> int:
    """How many members sets of these sizes share at least if they are similar."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int) -> set[int]:
    """The sizes of subsets by which a set of ``n`` members meets every similar set."""
    return {least_shared(n, b, percent) for b in range(-(-percent * n // 100), 100 * n // percent + 1)}


def small_limit(percent: int) -> int:
    """The largest size whose subsets cost no more rows than scanning lists would.

    A set in the lists costs a row for each prefix member, and about five times that for
    fetching and comparing it.
    """
    n = 1
    while sum(comb(n + 1, c) for c in subset_sizes(n + 1, percent)) <= 6 * (n + 2 - -(-percent * (n + 1) // 100)):
        n += 1
    return n


def bitmap(members: np.ndarray) -> bytes:
    """A parity bit for each of the positions that the members hash to, at least one per member."""
    size = max(512, 1 << (len(members) - 1).bit_length())
    counts = np.bincount((members >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Bitmaps (one a row) as they would be with ``size`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, size), axis=1)


def frequent_members(held: DataFrame, sample_rows: int = 5_000) -> np.ndarray:
    """Members that many sets have, from a sample spread over all of them.

    ``held`` has ``doc_id`` and ``members``. Frequent members only go last in the order of
    members. Any order gives the same links, so the sample has no effect on the result.
    """
    share = max(1, held.count() // sample_rows)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (m.as_py() for batch in batches for m in batch.column("members")):
            yield pa.RecordBatch.from_arrays([pa.array(unpacked(members).view(np.int64))], ["member"])

    counts = (held.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("members").mapInArrow(listed, "member bigint")
              .groupBy("member").count().where(F.col("count") > FREQUENT_SETS))
    found = counts.orderBy(F.desc("count"), "member").limit(FREQUENT_MOST).select("member").toArrow()
    members = np.sort(found.column("member").to_numpy().view(np.uint64))
    return members if len(members) else np.zeros(1, np.uint64)


def spanning_links(near, count: int) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` connects, at most one for each of ``count`` items.

    ``near(i, open)`` tells which of the items ``open`` are near item ``i``. Items already
    reached are not compared again with each other.
    """
    links, unseen = [], np.arange(count)
    while len(unseen):
        root, unseen = int(unseen[0]), unseen[1:]
        todo = [root]
        while todo and len(unseen):
            i = todo.pop()
            hit = near(i, unseen)
            todo += (found := unseen[hit].tolist())
            links += [(root, j) for j in found]
            unseen = unseen[~hit]
    return links


def grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of sorted batches by their first ``keys`` columns."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield key, rows


def in_blocks(rows: DataFrame, key: str, item: str) -> DataFrame:
    """Deal the rows of each key so that any two of them meet in one group of bounded size.

    Adds ``one`` and ``two``, the blocks that a group joins; keys of up to BLOCK_SETS rows stay whole.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    large = sizes.where("blocks > 1").withColumnRenamed(key, "large_key")
    block = F.pmod(F.xxhash64(item), F.coalesce("blocks", F.lit(1)))
    return (rows.join(large, F.col(key) == F.col("large_key"), "left").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
            .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
            .drop("large_key", "blocks", "block", "other"))


def similar_links(clusters: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Exact links within clusters: ``doc_id`` and ``other``, enough to connect all that similar sets connect.

    ``clusters`` has ``node`` and ``component``; ``held`` has ``doc_id`` and ``members``, its packed set.
    """
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in grouped(batches, 3):
            ids, members = [r[0] for r in found], [unpacked(r[1]) for r in found]
            n = np.array([len(m) for m in members])
            _, number = np.unique(np.concatenate(members), return_inverse=True)
            owner, order = np.repeat(np.arange(len(n)), n), np.argsort(number, kind="stable")
            lists, ends = owner[order], np.cumsum(np.bincount(number))
            sizes, own = np.bincount(number), np.split(number, np.cumsum(n)[:-1])

            def near(i: int, unseen: np.ndarray) -> np.ndarray:
                listed = own[i][sizes[own[i]] > 1]  # members of this set alone are in no other list
                steps = sizes[listed]
                scanned = np.arange(steps.sum()) + np.repeat(ends[listed] - np.cumsum(steps), steps)
                shared = np.bincount(lists[scanned], minlength=len(n))[unseen]
                return (100 + percent) * shared >= percent * (n[unseen] + n[i])

            links = spanning_links(near, len(found))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in links]), pa.array([ids[j] for _, j in links])],
                                                 ["doc_id", "other"])

    clustered = in_blocks(clusters, "component", "node").join(held, F.col("node") == F.col("doc_id"))
    return (clustered.select("component", "one", "two", "doc_id", "members")
            .repartition("component", "one", "two").sortWithinPartitions("component", "one", "two", "doc_id")
            .mapInArrow(similar, "doc_id bigint, other bigint"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link if the members they share are at least ``percent`` of all members of both.
    ``component_id`` is the smallest id reachable by links, the own one included. Null
    and empty texts have no shingles and link with nothing. Rows that repeat an id count as one
    document in the links, and each is returned. Rows without an id link with nothing. Other columns are ignored.
    """
    limit = small_limit(percent)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                members = [shingles(t.as_py(), width, hashes) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(m) for m in members], pa.int64()),
                     pa.array([bitmap(m) if len(m) else b"" for m in members], pa.binary()),
                     pa.array([packed(m) for m in members], pa.binary()),
                     pa.array([m.tobytes() if len(m) <= limit else b"" for m in members], pa.binary())],
                    ["doc_id", "n", "bits", "members", "small"])

    # The texts are read once; all later steps work on the stored sets.
    every = settle(texts.mapInArrow(sets, "doc_id bigint, n bigint, bits binary, members binary, small binary"))
    held = every.where("doc_id is not null and n > 0")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_members(held))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts: dict[bytes, int] = {}
            found: list[list[np.ndarray]] = [[], [], [], []]
            for doc, stored, small in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "members", "small"))):
                members = unpacked(stored)
                n = len(members)
                # Of equal sets in a batch the first stands for all.
                first = firsts.setdefault(small or stored, doc)
                listed, sizes = np.zeros(0, np.uint64), np.zeros(0, int)
                if first != doc:
                    listed, sizes = np.array([first], np.int64).view(np.uint64), np.array([-1])
                else:
                    if n <= limit:
                        subsets = [(c, s) for c in subset_sizes(n, percent) for s in combinations(np.frombuffer(small, np.uint64).tolist(), c)]
                        listed = np.array([int.from_bytes(blake2b(np.array(s, np.uint64).tobytes(), digest_size=8).digest(), "little")
                                           for _, s in subsets], np.uint64)
                        sizes = np.array([c for c, _ in subsets])
                    if 100 * n >= percent * (limit + 1):
                        place = np.searchsorted(frequent.value, members)
                        late = frequent.value[np.minimum(place, len(frequent.value) - 1)] == members
                        prefix = np.concatenate([members[~late], members[late]])[:n - -(-percent * n // 100) + 1]
                        listed, sizes = (prefix, np.zeros(len(prefix), int)) if n > limit else (
                            np.concatenate([listed, prefix]), np.concatenate([sizes, np.zeros(len(prefix), int)]))
                for column, values in zip(found, (listed, sizes, np.full(len(listed), doc), np.where(sizes > 0, n, 0))):
                    column.append(values)
            if found[0]:
                key, shared, doc, n = (np.concatenate(c) for c in found)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(shared.astype(np.int32)),
                                                  pa.array(doc.astype(np.int64)), pa.array(n.astype(np.int32))],
                                                 ["key", "shared", "doc_id", "n"])

    rows = held.select("doc_id", "members", "small").mapInArrow(keys, "key bigint, shared int, doc_id bigint, n int")
    by_key = Window.partitionBy("key", "shared")
    # All sets with a common subset of the needed size are similar to the smallest of them, or to none there.
    needed = F.ceil(percent * (F.col("n") + F.col("first.n")) / (100.0 + percent) - 1e-9)
    # Copies meet in many lists; lists of the same documents have the same key and count once.
    met = settle(rows
                 .withColumns({"docs": F.count(F.lit(1)).over(by_key), "first": F.min(F.struct("n", "doc_id")).over(by_key),
                               "members": F.bit_xor(F.xxhash64("doc_id")).over(by_key)})
                 .where(F.when(F.col("shared") > 0, F.col("shared") >= needed).otherwise((F.col("docs") > 1) | (F.col("shared") < 0)))
                 .select("doc_id", (F.col("shared") == 0).alias("list"),
                         F.when(F.col("shared") < 0, F.col("key")).when(F.col("shared") > 0, F.col("first.doc_id"))
                         .otherwise(F.xxhash64("members", "docs")).alias("other")).distinct())
    proven = met.where("not list").select("doc_id", "other")
    lists = met.where("list").select(F.col("other").alias("key"), "doc_id")
    sized = held.select("doc_id", "n", "bits")

    def maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in grouped(batches, 3):
            ids, n = [r[0] for r in found], np.array([r[1] for r in found])
            by_size: dict[int, np.ndarray] = {}
            length = np.array([len(r[2]) for r in found])
            for size in np.unique(length).tolist():
                for smaller in np.unique(length[length <= size]).tolist():
                    rows = np.frombuffer(b"".join(r[2] for r in found if len(r[2]) == size), np.uint8).reshape(-1, size)
                    by_size[size, smaller] = folded(rows, smaller)
            place = np.array([int((length[:i] == x).sum()) for i, x in enumerate(length)]) if len(by_size) > 1 else np.arange(len(found))

            def near(i: int, unseen: np.ndarray) -> np.ndarray:
                hit = np.zeros(len(unseen), bool)
                for size in np.unique(length[unseen]).tolist():
                    same = np.flatnonzero(length[unseen] == size)
                    low = min(size, int(length[i]))
                    other = by_size[size, low][place[unseen[same]]] if (size, low) in by_size else None
                    own = by_size[int(length[i]), low][place[i]]
                    differ = np.bitwise_count(other ^ own).sum(axis=1)
                    sizes = n[unseen[same]]
                    # Similar sets have similar sizes and differ in few members.
                    hit[same] = ((differ * (100 + percent) <= (100 - percent) * (sizes + n[i]))
                                 & (100 * np.minimum(sizes, n[i]) >= percent * np.maximum(sizes, n[i])))
                return hit

            links = spanning_links(near, len(found))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in links]), pa.array([ids[j] for _, j in links])],
                                                 ["doc_id", "other"])

    blocked = in_blocks(lists, "key", "doc_id").join(sized, "doc_id").select("key", "one", "two", "doc_id", "n", "bits")
    maybe = (blocked.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "n", "doc_id")
             .mapInArrow(maybe_similar, "doc_id bigint, other bigint"))
    clusters = components(maybe)

    large = similar_links(clusters, held.select("doc_id", "members"), percent)
    groups = components(proven.unionByName(large))

    return (every.select("doc_id", F.col("n").alias("n_shingles")).join(groups, F.col("doc_id") == F.col("node"), "left")
            .select(F.col("doc_id").cast(id_type).alias("doc_id"), "n_shingles",
                    F.coalesce("component", "doc_id").cast(id_type).alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of every group the row with the smallest id stays.

    Rows that repeat an id all stay if one does. The columns are those of ``docs``.
    """
    groups = similar_groups(docs, width, percent).where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("_id")).distinct()
    whole = docs.select(F.struct("*").alias("_doc"))
    return whole.join(groups, F.col("_doc.doc_id").eqNullSafe(F.col("_id")), "left_semi").select("_doc.*")
