"""The corpus operators against brute force on small made-up rows."""

import gzip
import hashlib
import json
import os
import random
import re
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from editflow.llm import bpe, jaccard, mixing, neighbours, paragraphs, passages, quality, quality_model, substrings, toxicity, warc
from editflow.llm.labelled import is_held_out
from editflow.session import run_dir

DOCS = "doc_id bigint, text string, source string, _doc int"


def made_up_docs(spark, seed=3, count=90):
    """Invented texts with copies, near copies, shared lines, nulls and odd characters, and a clashing column."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7)))
    shared = " ".join(word() for _ in range(60))
    texts = [None, "", "   ", "one", "Two words", "x" * 250, "ab " * 90, "\U0001f600 é　z\x1c"]
    while len(texts) < count:
        words = [word() for _ in range(draw.choice((5, 9, 12, 40, 120)))]
        kind = draw.random()
        if kind < 0.3 and texts[-1]:
            words = texts[-1].split(" ")
            words[draw.randrange(len(words))] = word()
        text = " ".join(words)
        texts.append(texts[-1] if kind > 0.9 else text + "\n" + shared if kind > 0.75 else text)
    rows = [(i, t, draw.choice(["a", "b", None]), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3), dict((r[0], r[1] or "") for r in rows)


def test_jaccard_groups_equal_brute_force(spark):
    docs, texts = made_up_docs(spark)
    for width, percent in ((4, 85), (2, 60)):
        sets = {}
        for i, text in texts.items():
            w = re.findall(r"[^\x20\x09-\x0D]+", text)
            sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        group = {i: i for i in sets}
        for i in sets:
            for j in sets:
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, width, percent).collect()}
        assert found == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("group_blocks", [substrings.GROUP_BLOCKS, 1])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, group_blocks):
    monkeypatch.setattr(substrings, "GROUP_BLOCKS", group_blocks)
    docs, texts = made_up_docs(spark)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"x" * 100
            seen.add(data[at:at + 100])
        expected[i] = (len(data), sum(map(bool, gone)), bytes(b for b, g in zip(data, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in substrings.without_repeats(docs).collect()}
    assert found == expected and any(removed for _, removed, _ in expected.values())


def test_every_byte_counts_in_a_block_name():
    text, tried = np.random.default_rng(4).integers(97, 123, 20_000).astype(np.uint8), 0
    ends = np.full(len(text), len(text))
    blocks = substrings.blocks_of(text, ends, 128)
    for first, last, name in zip(*(blocks[c].tolist() for c in ("first", "last", "name"))):
        if last - first + 128 >= 222 and tried < 20:
            changed = text.copy()
            changed[first + 74] ^= 1
            other = substrings.blocks_of(changed, ends, 128)
            same = (other["first"] == first) & (other["last"] == last)
            tried += int(same.sum())
            assert name not in other["name"][same]
    assert tried


def test_repeated_paragraphs_keep_the_first(spark):
    docs, texts = made_up_docs(spark)
    removed = {(r.doc_id, r.line) for r in paragraphs.repeated_paragraphs(docs).collect()}
    first = set()
    for i, text in sorted(texts.items()):
        for n, line in enumerate(text.split("\n")):
            if len(line.split()) >= 20:
                assert (i, n) in removed or line not in first
                first.add(line)
    cleaned = paragraphs.without_repeated_paragraphs(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert removed


def test_passages_repeat_inside_lines_and_across_line_breaks(spark):
    def words(name, count):  # invented words, none of them twice
        return [f"{name}{i}" for i in range(count)]

    passage, short = words("shared", 60), words("short", 30)
    wrapped = "\n".join(" ".join(passage[i:i + 12]) for i in range(0, 60, 12))
    texts = {
        1: " ".join(words("a", 200) + passage + words("b", 90)),
        2: " ".join(words("c", 40) + passage + words("d", 30)) + "\nend",
        3: "top\n\n" + wrapped + "\n\n" + " ".join(words("e", 25)),
        4: "\t".join(short),
        5: "\t".join(short) + "\n" + " ".join(words("f", 21)),
        6: "\n".join(" ".join(short[i:i + 10]) for i in range(0, 30, 10)),
        7: "again and " * 60,
        8: " ".join(words("g", 30) + passage[:49]),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    left = {r.doc_id: r.text for r in paragraphs.without_repeated_paragraphs(docs).collect()}
    assert left[1] == texts[1] and left[4] == texts[4] and left[8] == texts[8]
    assert left[2].split() == words("c", 40) + words("d", 30) + ["end"]
    assert left[3] == "top\n\n\n" + " ".join(words("e", 25))
    assert left[5] == " ".join(words("f", 21)) and left[6] == ""
    assert left[7].split() == ["again", "and"] * 25
    kept = {(r.doc_id, r.kept_doc_id, r.kept_line) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert kept == {(2, 1, 0), (3, 1, 0), (5, 4, 0), (6, 4, 0), (7, 7, 0)}


def test_repeated_runs_equal_brute_force(spark):
    docs, texts = made_up_docs(spark, seed=8, count=120)
    seen, expected = set(), set()
    for i, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for at in range(len(words) - 31):
            run = tuple(words[at:at + 32])
            if run in seen:
                expected |= {(i, at + k) for k in range(32)}
            seen.add(run)
    found = passages.repeated_runs(docs.where("text is not null").select("doc_id", "text"), 32).collect()
    same = {i for i, text in texts.items() if text.startswith("ab ab")}  # its first run stays
    assert {(r.doc_id, w) for r in found for w in range(r.first, r.end) if r.doc_id not in same} == {
        (i, w) for i, w in expected if i not in same} != set()


def test_mix_meets_targets_and_repeats(spark):
    docs, texts = made_up_docs(spark, count=300)
    mix = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.taken) for r in mix) == sorted((r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect())
    total = sum(r.size for r in mix)
    assert total == sum(len(t.split()) if "　" not in t and "\x1c" not in t else 2 for t in texts.values())
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        rows = [r for r in mix if r.source == source]
        assert rows[0].target <= 3 * rows[0].source_size
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 0.02 * rows[0].target + 20
        assert all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_measures_and_verdict(spark):
    clean = " ".join(f"some{i} plain{i} text{i}," for i in range(40))
    rows = [(1, clean), (2, None), (3, "a b c " * 60), (4, clean.replace(" ", "*** ")), (5, clean + "\n" + "home | news | about | help")]
    found = {r.doc.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, True]
    assert found[3].n_repeat_words == 180 and found[2].n_words == 0 and found[5].cleaned == clean


def test_only_notices_and_odd_signs_fail_a_line(spark):
    clean = ["The new design includes a larger hall.", "They keep the old catalog in the library.", "She asked him to sign in at the front desk.",
             "The privacy policy of the town was debated for years.", '"I don\'t know," he said. "Maybe we should wait."',
             "By. Onlyou. Erou.", "'No!' - 'Yes?' - 'No...'", ""]
    bad = ["All rights reserved.", "Copyright 2020. All rights reserved.", "This work is licensed under the GNU General Public License, version 3.",
           "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.", "Please sign in to continue", "Sign in or register",
           "home | news | about | help", "so*** many### signs$$$", "BUY!! THIS!! NOW!!", "Chapter one ............ 12"]
    lines = spark.createDataFrame([(line,) for line in clean + bad], "line string")
    failed = [r.line for r in lines.where(quality.line_fails(F.col("line"), quality.LineRules())).collect()]
    assert failed == bad


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(file)
    docs, texts = made_up_docs(spark)
    for row in bpe.round_trip(docs, file).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert list(array("I", bytes(row.ids))) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_last_stage_shows_the_decoded_text(spark, tmp_path, monkeypatch):
    vocabulary = {c: i for i, c in enumerate(bpe.byte_letters())}  # a made-up tokenizer without merges
    (tmp_path / "word_bpe_49k.json").write_text(json.dumps({"model": {"vocab": vocabulary, "merges": []}}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    row = corpus_pipeline.encode(spark, spark.createDataFrame([(1, "ab")], "doc_id bigint, text string"), "").first()
    assert row.n_tokens == 2 and row.decoded_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_lookahead_is_sufficient():
    letters = bpe.byte_letters()
    for seed in range(60):  # random merge lists, invented for the test
        draw, vocabulary, tokens, merges = random.Random(seed), {c: i for i, c in enumerate(letters)}, ["a", "b", "c"], []
        for _ in range(12):
            a, b = draw.choice(tokens), draw.choice(tokens)
            if a + b not in vocabulary:
                vocabulary[a + b] = len(vocabulary)
                merges.append([a, b])
                tokens.append(a + b)
        encoder = bpe.Encoder({"model": {"vocab": vocabulary, "merges": merges}})
        encoder.window = encoder.lookahead + max(encoder.lengths.values())
        text = "".join(draw.choice("aabc") for _ in range(400)).encode()
        assert list(encoder.piece(text)) == encoder.merged([encoder.inner[b] for b in text])


def test_archive_round_trip_and_lookup(spark):
    rows = [(1, "http://a.example/x", "<p>one"), (2, "http://b.example/", "<p>one"), (3, None, None), (4, "http://a.example/y z", "é\r\n\r\n")]
    folder = run_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    warc.write_index(spark, folder, block_entries=2)
    found = {r.page_id: r for r in warc.read_captures(spark, folder).collect()}
    assert [(found[i].record_type, found[i].refers_to, found[i].payload_bytes) for i in (1, 2, 3, 4)] == [
        ("response", None, 6), ("revisit", 1, 6), ("response", None, 0), ("response", None, 6)]
    assert bytes(found[4].payload) == "é\r\n\r\n".encode()
    assert [r.page_id for r in warc.read_captures(spark, folder, ["http://b.example/"]).collect()] == [2]


def test_neighbours_recall(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 7, 1.0) for _ in range(8)]) for i in range(1500)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, rows[0][1]), (2004, rows[0][1])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 100 == 0)
    got, hits = {}, 0
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    vectors = dict(rows[:1500] + rows[-2:])
    for q, ids in got.items():
        true = sorted((sum((a - b) ** 2 for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:10]
        hits += len({i for _, i in true} & set(ids))
    assert len(got) == 15 and hits >= 0.9 * 150 and got[0][:2] == [2003, 2004]


def test_classifiers_learn_held_out_labels(spark):
    draw = random.Random(9)
    plain = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1200):  # invented texts: "grobble" stands for an insult, signs for junk
        toxic, good = int(draw.random() < 0.3), int(draw.random() < 0.6)
        words = draw.choices(plain, k=40) + ["grobble"] * 2 * toxic
        draw.shuffle(words)
        rows.append((i, " ".join(w if good else w + "###" for w in words)))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame([*rows, (5000, None)], "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for score, label in ((toxicity.score_toxicity, "toxic"), (quality_model.score_quality, "quality")):
        scored = score(docs, known)
        held = scored.where("held_out").join(known, "doc_id")
        assert held.where(F.col("predicted") == F.col(label)).count() > 0.95 * held.count() > 100
        assert scored.count() == 1201 and scored.where("score is null or score < 0 or score > 1").count() == 0
        assert score(docs, known.limit(0)).count() == 1201


def test_quality_without_rows_to_learn_from_is_the_share(spark):
    """All labelled rows fall into the quarter that sets the temperature. The texts are made up."""
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(4))
    ids = [r.doc_id for r in spark.range(200).toDF("doc_id").where((place == 0) & ~is_held_out(F.col("doc_id"))).limit(4).collect()]
    docs = spark.createDataFrame([(i, "some words") for i in ids], "doc_id bigint, text string")
    known = spark.createDataFrame([(i, int(n == 0)) for n, i in enumerate(ids)], "doc_id bigint, quality int")
    assert [r.score for r in quality_model.score_quality(docs, known).collect()] == [0.25] * 4


def test_digest_is_base32_sha1(spark):
    row = spark.createDataFrame([("abc",)], "t string").select(warc.base32_sha1(F.col("t").cast("binary")).alias("d")).first()
    assert row.d == __import__("base64").b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_empty_tables_and_repeated_rows(spark):
    """No operator needs rows, and none loses or adds any for rows that repeat."""
    docs = spark.createDataFrame([(1, "one two three four five six " * 12, "a", 1), (1, "one two three four five six " * 12, "a", 1),
                                  (None, None, None, None), (2, "", None, 2)], DOCS)
    operators = (jaccard.similar_groups, substrings.without_repeats, quality.judged, mixing.mix_sources)
    for operator in operators:
        assert operator(docs).count() == 4
        assert operator(docs.limit(0)).count() == 0
    for operator in (jaccard.one_of_each_group, paragraphs.without_repeated_paragraphs, mixing.mixed_documents, quality.clean_documents):
        assert operator(docs.limit(0)).count() == 0
        assert operator(docs).columns == docs.columns
    vectors = spark.createDataFrame([(0, None)], "vec_id bigint, embedding array<double>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).count() == 0
    folder = run_dir(spark, "warc-empty")
    warc.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    warc.write_index(spark, folder)
    assert warc.read_captures(spark, folder).count() == 0


def test_archive_records_are_gzip_members(spark):
    """An archive takes less room than its pages, and any gzip reader gives plain WARC text. The page is made up."""
    page, folder = "<p>some words of a page</p>\n" * 2000, run_dir(spark, "warc-gzip")
    warc.write_archive(spark.createDataFrame([(i, f"http://a.example/{i}", f"{i}{page}") for i in range(20)],
                                             "page_id bigint, url string, html string"), folder)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{folder}/archive").collect()]
    text = b"".join(gzip.decompress(file) for file in files)
    assert text.count(b"WARC/1.1\r\n") == text.count(b"</p>\n\r\n\r\n") == 20
    assert sum(map(len, files)) < len(page) < len(text) / 20
    warc.write_index(spark, folder)
    assert {r.page_id: bytes(r.payload).decode() for r in warc.read_captures(spark, folder).collect()} == {
        i: f"{i}{page}" for i in range(20)}
