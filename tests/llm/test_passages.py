"""Hashing words and finding rows that meet, against plain versions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from editflow.llm import passages


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(passages, "PIECE_BYTES", 64)
    draw = random.Random(4)
    words = ["".join(draw.choice("abABé\x1c") for _ in range(draw.choice((1, 2, 3, 200)))) for _ in range(400)]
    data = "".join(w + draw.choice([" ", "\n", "\t\r", "  "]) for w in words).encode()
    hashed, starts = passages.hashed_words(data)
    plain = data.lower().split()
    assert [data[s:s + len(w)].lower() for s, w in zip(starts.tolist(), plain)] == plain and len(hashed) == len(plain)
    names = dict(zip(plain, hashed.tolist()))
    assert [names[w] for w in plain] == hashed.tolist() and len(set(names.values())) == len(names)
    assert [len(c) for c in passages.hashed_words(b"")] == [0, 0] == [len(c) for c in passages.hashed_words(b" \n\t")]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_rows_meet_across_batches(size):
    draw = random.Random(size)
    rows = sorted((draw.randrange(40), draw.randrange(2), n, 0) for n in range(90))
    key, name, doc, first = (np.array(c, np.int64) for c in zip(*rows))
    zero, no = np.zeros(len(rows), np.int32), np.zeros(len(rows), bool)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (key, name, doc, first.astype(np.int32), zero, zero, no, no, zero)],
        [c.split()[0] for c in passages.ROW.split(", ")])
    found = [(r["doc_id"], r["kept_doc_id"]) for b in passages.met_rows(iter([batch.slice(i, size) for i in range(0, 90, size)]))
             for r in b.to_pylist()]
    expected = []
    for k, n, d, _ in rows:
        kept = min(r[2] for r in rows if r[:2] == (k, n))
        if d != kept or any(r[0] == k and r[1] != n for r in rows):
            expected.append((d, kept))
    assert sorted(found) == sorted(expected)
