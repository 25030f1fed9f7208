"""Runs in the words of a text: maximal stretches that repeat with a period.

The Lyndon array gives the longest Lyndon word that starts at each position: a word less
than all its proper endings. Every run holds such a word of its period's length, under one
of two opposite orders of the alphabet. So both arrays name a period for each position,
and extending these as far as they hold finds all runs.

The arrays come from the first phase of Baier's suffix sorting. It keeps suffixes in
groups by the Lyndon word they are known to start with. Going from the greatest group to
the least, it appends each member's word to that of the nearest earlier suffix in a lesser
group, which the same phase finds by hopping over what is done.

How far a period holds is the longest common extension (LCE) of two positions, read from
numbered blocks of 1, 2, 4, ... words for all positions at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lyndon_array(text: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position, for a text of small numbers."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    letters = text[order]
    heads = np.flatnonzero(np.r_[True, letters[1:] != letters[:-1]])
    # A group is known by its first place in the order of suffixes. Its list can still hold
    # members that have moved on.
    place = np.empty(n, np.int64)
    place[order] = np.repeat(heads, np.diff(np.r_[heads, n]))
    group: list[int] = place.tolist()
    members = {h: part.tolist() for h, part in zip(heads.tolist(), np.split(order, heads[1:]))}
    ends = dict(zip(heads.tolist(), np.r_[heads[1:], n].tolist()))  # group: where it ends
    starts = {end: head for head, end in ends.items()}
    length, parent = [1] * n, [-1] * n
    end = n
    while end > 0:
        head = starts.pop(end)
        children: dict[int, int] = {}
        for i in members.pop(head):
            if group[i] != head:
                continue
            p = i - 1
            while p >= 0 and group[p] >= head:
                p = parent[p]
            parent[i] = p
            if p >= 0:
                length[p] = i + length[i] - p
                children[p] = children.get(p, 0) + 1
        # Of one group, the suffixes that take the word most often are the greatest.
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in children.items():
            moved.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(moved, reverse=True):
            movers = moved[times, old]
            last = ends[old]
            new = last - len(movers)
            if new == old:
                members[old] = sorted(movers)
                continue
            ends[old], starts[new] = new, old
            ends[new], starts[last] = last, new
            members[new] = sorted(movers)
            for p in movers:
                group[p] = new
        end = head
    return np.array(length)


def numbered_blocks(text: np.ndarray) -> list[np.ndarray]:
    """For blocks of 1, 2, 4, ... words, equal numbers where equal blocks start."""
    levels, size = [np.unique(text, return_inverse=True)[1]], 1
    while 2 * size <= len(text):
        last = levels[-1]
        pairs = last[:len(text) - 2 * size + 1] * len(text) + last[size:]
        levels.append(np.unique(pairs, return_inverse=True)[1])
        size *= 2
    return levels


def common_extension(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from positions ``a`` and ``b`` on, or with ``back`` up to and with them."""
    n = len(levels[0])
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        size, numbers = 1 << level, levels[level]
        first, second = (a - size + 1, b - size + 1) if back else (a, b)
        inside = (np.minimum(first, second) >= 0) & (np.maximum(first, second) + size <= n)
        same = np.zeros(len(a), bool)
        same[inside] = numbers[first[inside]] == numbers[second[inside]]
        step = np.where(same, size, 0)
        total += step
        a, b = (a - step, b - step) if back else (a + step, b + step)
    return total


def runs_of(text: np.ndarray, least_length: int = 2, least_power: int = 2) -> np.ndarray:
    """The runs of a text of numbers as rows ``start, period, length``, ordered by start and period.

    They hold at least ``least_length`` numbers and ``least_power`` periods (two or more).
    ``period`` is the smallest one, and no neighbour continues it.
    """
    if not len(text):
        return np.zeros((0, 3), np.int64)
    _, text = np.unique(text, return_inverse=True)
    levels, found = numbered_blocks(text), []
    for ordered in (text, text.max() - text):
        period = lyndon_array(ordered)
        at = np.flatnonzero(np.arange(len(text)) + period < len(text))
        period = period[at]
        behind = common_extension(levels, at - 1, at + period - 1, back=True)
        length = behind + period + common_extension(levels, at, at + period)
        long = length >= np.maximum(least_length, least_power * period)
        found.append(np.stack([at - behind, period, length], 1)[long])
    runs = np.concatenate(found)
    return np.unique(runs, axis=0) if len(runs) else runs


def repetitive(words: np.ndarray, least_length: int, least_power: int) -> list[tuple[int, int]]:
    """The stretches of words that can hold a run; all others can't, and an ordinary text has hardly any.

    A run of ``length`` words with period ``p`` has ``length - 2`` windows of three words, so
    each of them occurs at least ``(length - 2) // p`` times in it. Words outside all windows
    that occur as often are in no run.
    """
    often = min(least_power - 1, max(least_length, least_power) - 2)
    if len(words) < 3 or often < 2:
        return [(0, len(words))]
    pairs = np.unique(words[:-1] * len(words) + words[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(words) + words[2:], return_inverse=True, return_counts=True)
    frequent = times[window] >= often
    covered = np.zeros(len(words) + 2, np.int8)  # one place of room at each end
    for shift in (1, 2, 3):
        covered[shift:shift + len(frequent)] |= frequent
    edges = np.flatnonzero(np.diff(covered))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least_length]


def text_runs(text: bytes, least_length: int, least_power: int) -> tuple[int, np.ndarray, bytes]:
    """Number of words, runs as ``runs_of`` gives them, and the text with one period left of each."""
    words = text.split()
    number = defaultdict(count().__next__)
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = [runs_of(numbers[a:b], least_length, least_power) + [a, 0, 0]
             for a, b in repetitive(numbers, least_length, least_power)]
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    if len(runs):
        start, period, length = runs.T
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        words = list(compress(words, (np.cumsum(depth) == 0).tolist()))
    return len(numbers), runs, b" ".join(words)


def repeated_runs(docs: DataFrame, least_length: int = 6, least_power: int = 4) -> DataFrame:
    """The runs of words in every text, and the text without their repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and ``period``,
    counted in words from 0, by start and period), ``strongest`` (the run with most periods,
    the first among equals, or null) and ``collapsed``: the words, one space between them,
    without those that any run holds after its first period.

    Words are what ASCII white space separates. A null or empty text has none, and its
    ``collapsed`` is empty. Each row is searched for itself, so repeated rows repeat, an
    empty table gives an empty result, and other columns are ignored. A task holds one
    batch of texts at a time; time grows with ``n log n`` for a text of any length.
    """
    if least_power < 2:
        raise ValueError("a run has two periods at least")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, strongest, collapsed = [], [], [], []
            for text in batch.column("text"):
                size, found, left = text_runs(text.as_py() or b"", least_length, least_power)
                rows = [{"start": s, "length": n, "period": p} for s, p, n in found.tolist()]
                sizes.append(size)
                runs.append(rows)
                strongest.append(max(rows, key=lambda r: Fraction(r["length"], r["period"]), default=None))
                collapsed.append(left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run_type)),
                 pa.array(strongest, run_type), pa.array(collapsed, pa.binary())],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        searched, f"doc_id {id_type}, n_words bigint, runs array<{run}>, strongest {run}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
