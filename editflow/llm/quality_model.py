"""Text quality from random-indexing word vectors and a small neural network.

Every token has an index vector: a few random signs drawn from its own hash. A
token's word vector is the sum of the index vectors of its neighbours over the fitting
sample, so tokens used alike get vectors alike. A word gives two tokens, itself and
its shape (``Aa.``, ``a$``), so unknown words have a vector too; a word that repeats the
one before it gives a third. A document is the mean of its tokens' vectors. A network
with one hidden layer scores it, and a temperature fitted on rows that the network has
not seen turns its outputs into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.llm.labelled import fitting_sample, is_held_out
from editflow.llm.tables import settle

REPEAT = "\x00repeat"
SHAPES = ((re.compile(r"[^\W\d_A-ZÀ-Þ]+"), "a"), (re.compile(r"[A-ZÀ-Þ]+"), "A"), (re.compile(r"\d+"), "0"),
          (re.compile(r"([^\w\s])\1+"), r"\1"))


def shape(word: str) -> str:
    """The word with runs of small letters, capitals, digits or one sign shortened to one."""
    for pattern, short in SHAPES:
        word = pattern.sub(short, word)
    return "\x00" + word[:8]


def index_vector(token: str, size: int) -> np.ndarray:
    """Eight random signs among ``size`` places, always the same for a token."""
    draw = np.random.default_rng(zlib.crc32(token.encode("utf-8", "replace")))
    vector = np.zeros(size)
    vector[draw.choice(size, 8, replace=False)] = draw.choice((-1.0, 1.0), 8)
    return vector


class Tokens(dict):
    """From a word to the numbers of its own token and its shape, -1 where unknown; bounded in size."""

    def __init__(self, vocabulary: dict[str, int], most: int = 200_000):
        self.vocabulary, self.most = vocabulary, most

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = (self.vocabulary.get(word.lower(), -1), self.vocabulary.get(shape(word), -1))
        return found

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers by word (own, shape), and which words repeat the one before."""
        words = text.split()
        numbers = np.array([self[w] for w in words], np.int64).reshape(-1, 2)
        return numbers, np.array([False, *(a == b for a, b in zip(words, words[1:]))][:len(words)], bool)


def learn_vocabulary(sample: DataFrame, size: int) -> dict[str, int]:
    """Numbers for the ``size`` tokens that most documents of the sample have."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (t.as_py() for batch in batches for t in batch.column("text")):
            words = set(text.split())
            yield pa.RecordBatch.from_pydict({"token": list({w.lower() for w in words} | {shape(w) for w in words})})

    common = (sample.select("text").mapInArrow(found, "token string").groupBy("token").count()
              .orderBy(F.desc("count"), "token").limit(size).collect())
    return {token: i for i, token in enumerate([REPEAT, *(row["token"] for row in common)])}


def learn_vectors(sample: DataFrame, vocabulary: dict[str, int], size: int) -> np.ndarray:
    """Word vectors by token number: the summed index vectors of neighbours, scaled to length one."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, index = Tokens(vocabulary), np.stack([index_vector(t, size) for t in vocabulary] + [np.zeros(size)])
        total = np.zeros((len(vocabulary) + 1, size))
        for text in (t.as_py() for batch in batches for t in batch.column("text")):
            numbers, repeats = tokens.of(text)
            own = index[numbers[:, 0]] + index[numbers[:, 1]]  # number -1 is the last row, all zero
            around = np.zeros_like(own)
            around[1:] += own[:-1]
            around[:-1] += own[1:]
            for column in (0, 1):
                np.add.at(total, numbers[:, column], around + own)
            total[0] += (around + own)[repeats].sum(axis=0)
        used = np.flatnonzero(np.abs(total[:-1]).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(list(total[used]), pa.list_(pa.float64()))],
                                         ["token", "vector"])

    rows = (sample.select("text").mapInArrow(sums, "token bigint, vector array<double>").groupBy("token")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("vector")).collect())
    vectors = np.stack([index_vector(t, size) for t in vocabulary] + [np.zeros(size)])
    for row in rows:
        vectors[row["token"]] += row["vector"]
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def pooled(text: str, tokens: Tokens, vectors: np.ndarray) -> np.ndarray:
    """The mean vectors of a text's words, of their shapes and of its repeats, and its length."""
    numbers, repeats = tokens.of(text)
    n = max(1, len(numbers))
    return np.concatenate([vectors[numbers[:, 0]].sum(axis=0) / n, vectors[numbers[:, 1]].sum(axis=0) / n,
                           [repeats.sum() / n, np.log1p(len(numbers)) / 10]])


class Network:
    """One hidden layer of rectified units, trained by Adam; scores are divided by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, 1.0
        self.weights = [draw.normal(0, (2 / inputs.shape[1]) ** 0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
                        draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(inputs)), max(1, len(inputs) // 128)):
                step += 1
                for i, slope in enumerate(self.slopes(inputs[rows], labels[rows])):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                    self.weights[i] = self.weights[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def slopes(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.weights
        x = np.clip((inputs - self.mean) / self.scale, -8, 8)
        h = np.maximum(0, x @ a + b)
        off = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - labels) / len(labels)
        back = np.outer(off, c) * (h > 0)
        return [x.T @ back + 1e-4 * a, back.sum(axis=0), h.T @ off + 1e-4 * c, off.sum(keepdims=True)]

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(0, np.clip((inputs - self.mean) / self.scale, -8, 8) @ a + b) @ c + d

    def calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Choose the temperature with the least log loss on rows not trained on."""
        out = self.outputs(inputs) * np.where(labels > 0, -1, 1)
        tried = np.geomspace(0.25, 8, 61)
        self.temperature = float(tried[np.argmin([np.logaddexp(0, out / t).sum() for t in tried])])

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(inputs) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, vocabulary_size: int = 5_000,
                  vector_size: int = 64, threshold: float = 0.3) -> DataFrame:
    """The probability that each text is of good quality: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Vocabulary, vectors and network are fitted on at most ``sample_rows`` labelled documents
    that are not held out; a quarter of them sets the temperature. What reaches the
    driver is bounded by these parameters. Without labels of both kinds, or if that quarter holds
    them all, every score is the share of good ones in the sample, 0 for an empty one. Every row gets a score, with a
    null or empty text as well; other columns are ignored.
    """
    sample = settle(fitting_sample(docs, labels, "quality", sample_rows))
    vocabulary = learn_vocabulary(sample.where("fold > 0"), vocabulary_size)
    vectors = learn_vectors(sample.where("fold > 0"), vocabulary, vector_size)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, vectors))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, table = Tokens(shared.value[0]), shared.value[1]
        for batch in batches:
            rows = [pooled(t.as_py(), tokens, table) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(rows, pa.list_(pa.float64()))],
                                             ["label", "fold", "inputs"])

    rows = sample.select("text", "label", "fold").mapInArrow(pool, "label double, fold bigint, inputs array<double>").toPandas()
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    if rows["label"].nunique() < 2 or not (rows["fold"] > 0).any():
        share = float(rows["label"].mean()) if len(rows) else 0.0
        return docs.select("doc_id", held_out, F.lit(share).alias("score"), F.lit(int(share >= threshold)).alias("predicted"))
    rows = rows.sort_values(["fold", "label"], kind="stable", key=lambda c: c).reset_index(drop=True)
    inputs, good, fold = np.stack(rows["inputs"]), rows["label"].to_numpy(), rows["fold"].to_numpy()
    network = Network(inputs[fold > 0], good[fold > 0])
    if (fold == 0).any():
        network.calibrate(inputs[fold == 0], good[fold == 0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, table = Tokens(shared.value[0]), shared.value[1]
        for batch in batches:
            if batch.num_rows:
                found = np.stack([pooled(t.as_py() or "", tokens, table) for t in batch.column("text")])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.scores(found))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
            .select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
