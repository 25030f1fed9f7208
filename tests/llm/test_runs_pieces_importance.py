"""Runs of words, SentencePiece encoding and importance resampling on small made-up rows."""

import hashlib
import math
import os
import random
import re
import struct
from array import array
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from editflow.llm import importance, jobs, pieces, runs

DOCS = "doc_id bigint, text string, rank int"  # rank clashes with a result column


def slow_runs(text, least_length, least_power):
    """Runs as (start, period, length), by trying every period."""
    found = set()
    for p in range(1, len(text)):
        at = 0
        while at + p < len(text):
            end = at
            while end + p < len(text) and text[end] == text[end + p]:
                end += 1
            length = end - at + p
            stretch = text[at:at + length]
            if end > at and length >= max(least_length, least_power * p) and not any(
                    stretch[q:] == stretch[:-q] for q in range(1, p)):
                found.add((at, p, length))
            at = end + 1
    return sorted(found)


def test_runs_and_lyndon_words_equal_brute_force():
    draw = random.Random(2)
    for _ in range(700):
        text = [draw.randrange(draw.choice((1, 2, 3, 5))) for _ in range(draw.randrange(1, 40))]
        text += text[:draw.randrange(6)] * draw.randrange(7)
        lyndon = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert runs.lyndon_array(np.array(text)).tolist() == lyndon
        for least_length, least_power in ((2, 2), (6, 4), (1, 3), (3, 7)):
            expected = slow_runs(text, least_length, least_power)
            assert [*map(tuple, runs.runs_of(np.array(text), least_length, least_power).tolist())] == expected
            n, found, _ = runs.text_runs(" ".join(map(str, text)).encode(), least_length, least_power)
            assert n == len(text) and [*map(tuple, found.tolist())] == expected


def test_runs_of_long_texts():
    assert runs.runs_of(np.zeros(30_000, int), 6, 4).tolist() == [[0, 1, 30_000]]
    assert [0, 10, 30_000] in runs.runs_of(np.array(([0] * 9 + [1]) * 3000), 6, 4).tolist()


def test_repetitions_are_reported_and_removed(spark):
    rows = [(1, "go go\tgo go\ngo go on", 1), (2, None, 1), (3, "", None), (4, "a b c " * 5 + "d", 1), (5, "no runs here", 1),
            (None, "x " * 5, 1), (4, "a b c " * 5 + "d", 1), (6, "u u u u u u then v v v v v v", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = runs.repeated_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].collapsed == "go on" and tuple(by_id[1].strongest) == (0, 6, 1) and by_id[1].n_words == 7
    assert by_id[4].collapsed == "a b c d" and [tuple(r) for r in by_id[4].runs] == [(0, 15, 3)]
    assert by_id[2].collapsed == by_id[3].collapsed == "" and by_id[2].strongest is None
    assert by_id[None].collapsed == "x x x x x" and by_id[5].runs == []
    assert by_id[6].collapsed == "u then v" and by_id[6].strongest.start == 0
    report = {r.doc_id: r for r in jobs.repetition_report(docs).collect()}
    assert report[6].runs_sha256 == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest() and report[6].exponent_milli == 6000
    assert report[2].runs_sha256 == report[2].collapsed_sha256 == hashlib.sha256().hexdigest()
    assert runs.repeated_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def piece_model():
    pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(piece_model):
    from sentencepiece import SentencePieceProcessor

    library, model = SentencePieceProcessor(model_file=piece_model), pieces.read_model(piece_model)
    encoder, draw = pieces.Encoder(model, cached=50), random.Random(1)
    alphabets = ["ab ", "   a▁", "the ing on", "a\n\t b\x00", "éà日本語の ", "".join(map(chr, range(32, 600))), "0123 .,;", "=-_ "]
    texts = ["", "<s>", "<0x0A>", "▁", " " * 99, "a" * 99, "ab" * 20_000, "\U0010ffff\U0001f600"]
    texts += ["".join(draw.choices(alphabet, k=size)) for alphabet in alphabets for size in (1, 3, 8, 30, 200) for _ in range(20)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert list(array("I", encoder.encode(text))) == ids
        assert pieces.decode(ids, model) == library.decode(ids)
    for _ in range(500):  # ids that no text gives
        ids = [draw.randrange(draw.choice((260, 32_000))) for _ in range(6)]
        assert pieces.decode(ids, model) == library.decode(ids)


def test_piece_round_trip_of_odd_rows(spark, piece_model):
    rows = [(1, "Two words", 1), (2, None, 1), (3, "", None), (1, "Two words", 1), (None, "né\n" * 5000, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = pieces.round_trip(docs, piece_model, batch_chars=10).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert {r.n_tokens for r in found if r.doc_id in (2, 3)} == {2}
    assert pieces.round_trip(docs.limit(0), piece_model).count() == 0


def test_hashes_equal_the_library():
    xxhash = pytest.importorskip("xxhash")
    numbers = np.random.default_rng(1).integers(0, 1 << 63, (3, 20), dtype=np.uint64) * np.uint64(2)
    for size in (1, 2, 3):
        packed = [struct.pack(f"<{size}Q", *column) for column in numbers[:size].T.tolist()]
        assert importance.xxhash64([*numbers[:size]]).tolist() == [*map(xxhash.xxh64_intdigest, packed)]


def test_equal_keys_do_not_join_different_ngrams():
    keys, column = np.zeros(50, np.uint64), np.arange(50) % 20
    slots, holder = importance.interned(keys, [column])
    assert len(set(slots.tolist())) == 20 and (column[holder[slots]] == column).all()


def slow_ngrams(text, buckets=10_000):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + k]).encode()) % buckets for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_brute_force(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeéÉZ9", k=draw.randint(1, 5)))
    texts = [None, "", " .,", "x" * 70_000 + " y"] + [draw.choice((" ", "\n", ", ")).join(word() for _ in range(draw.choice((3, 19, 20, 60))))
                                                      for _ in range(300)]
    target = [texts[9], texts[10], None, "Words of the target."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1)], DOCS).repartition(5)
    found = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10)
    grams = [*map(slow_ngrams, texts)]
    corpus, wanted = Counter(), Counter()
    for _, features in [*grams, grams[7]]:
        corpus.update(features)
    for text in target:
        wanted.update(slow_ngrams(text)[1])
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    expected = []
    for i in [*range(len(texts)), 7]:
        n, features = grams[i]
        chance = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, features))
        expected.append([i, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None])
    long = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(long[:10 * len(long) // 100], 1):
        row[5] = rank
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected), key=str)


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two three " * 9, 1), (None, None, 1), (2, "one two three " * 9, 1)], DOCS)
    assert sorted(r.rank or 0 for r in importance.resampled(docs, docs, percent=100).collect()) == [0, 1, 2]
    assert importance.resampled(docs.limit(0), docs).count() == 0
    assert importance.resampled(docs, docs.limit(0)).where(F.col("score").isNull()).count() == 0
