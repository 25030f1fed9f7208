"""Toxicity of texts: boosted trees over a few dense features, with isotonic calibration.

The features are densities: of words in a lexicon, of lexicon words near a second
person pronoun, of capitals, of exclamation and question marks, and of obfuscated
lexicon words such as ``1d1ot``. The lexicon is learned from the labelled sample and
holds words and word beginnings that toxic documents have far more often than others,
so it covers whatever languages the labels cover, inflected forms included.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.llm.labelled import fitting_sample, is_held_out
from editflow.llm.tables import settle

EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¡¿«»“”„‘’…–—"
#: Second person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch euer "
                          "tu toi te ton ta vous votre tú ti usted ustedes vosotros".split())
#: Signs that stand for letters in obfuscated words.
STAND_INS = str.maketrans("013457@$!", "oieastasi")
STEMS = (4, 5, 6)
NEAR = 5
FEATURES = ("weight_density", "hit_density", "strongest", "near_second_person", "obfuscated",
            "capitals", "marks", "log_words", "hits")


def terms(word: str) -> list[str]:
    """The lexicon entries a word can match: itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def learn_lexicon(sample: DataFrame, size: int, least_docs: int = 5, least_odds: float = 3.0) -> dict[str, float]:
    """Log odds of the ``size`` entries most typical of toxic texts.

    An entry counts once per document. It is taken if at least ``least_docs`` toxic
    documents have it and its smoothed log odds reach ``least_odds``.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label")):
                words = {w.strip(EDGES) for w in text.as_py().lower().split()}
                entries = list({t for w in words if w for t in terms(w)})
                yield pa.RecordBatch.from_pydict({"term": entries, "label": [label.as_py()] * len(entries)})

    counts = sample.select("text", "label").mapInArrow(found, "term string, label double")
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    odds = F.log((F.col("toxic") + 0.1) / ((totals[0] or 0) + 1.0)) - F.log((F.col("clean") + 0.1) / ((totals[1] or 0) + 1.0))
    best = (counts.groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .where(F.col("toxic") >= least_docs).withColumn("odds", odds).where(F.col("odds") >= least_odds)
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(size).collect())
    return {row["term"]: row["odds"] for row in best}


class Known(dict):
    """The lexicon weight of each word met, negative where it was obfuscated; bounded in size."""

    def __init__(self, lexicon: dict[str, float], most: int = 200_000):
        self.lexicon, self.most = lexicon, most

    def weight(self, word: str) -> float:
        return max((self.lexicon.get(t, 0.0) for t in terms(word)), default=0.0)

    def __missing__(self, word: str) -> float:
        bare = word.strip(EDGES)
        weight = self.weight(bare)
        if not weight and (plain := re.sub(r"[*._-]", "", word.translate(STAND_INS)).strip(EDGES)) != bare:
            weight = -self.weight(plain)
        if len(self) >= self.most:
            self.clear()
        self[word] = weight
        return weight


def measured(text: str, known: Known) -> list[float]:
    """The values of FEATURES for one text."""
    words = text.lower().split()
    weights = np.fromiter(map(known.__getitem__, words), float, len(words))
    hits = np.flatnonzero(weights)
    near = sum(any(w.strip(EDGES) in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits.tolist())
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n, size = max(1, len(words)), max(1, len(data))
    return [float(np.abs(weights).sum()) / n, len(hits) / n, float(np.abs(weights).max(initial=0)), near / n,
            float((weights < 0).sum()) / n, float(((data >= 65) & (data <= 90)).sum()) / size,
            (text.count("!") + text.count("?")) / size, math.log1p(len(words)), math.log1p(len(hits))]


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a vector of features. A null text counts as empty."""
    kept = docs.select(keep.split(", "))
    names = kept.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(lexicon)
        for batch in batches:
            rows = [measured(t.as_py() or "", known) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                             [*names, "values"])

    return (docs.select(*names, F.col("text").alias("_text")).mapInArrow(features, f"{schema}, `values` array<double>")
            .withColumn("features", array_to_vector("values")).drop("values"))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, lexicon_size: int = 2_000,
                   trees: int = 15, depth: int = 3) -> DataFrame:
    """The probability that each text is toxic: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The model is fitted on at most ``sample_rows`` labelled documents that are not held
    out: three quarters grow the trees, one quarter calibrates them. Without labels of
    both kinds there every score is the share of toxic ones in the sample, 0 for an empty sample.
    Every row gets a score, with a null or empty text as well; other columns are ignored.
    """
    sample = settle(fitting_sample(docs, labels, "toxic", sample_rows))
    kinds = {(row["calibrate"], row["label"]): row["count"] for row in
             sample.groupBy((F.col("fold") == 0).alias("calibrate"), "label").count().collect()}
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    if len(kinds) < 4:
        share = sum(n for (_, label), n in kinds.items() if label) / max(1, sum(kinds.values()))
        return docs.select("doc_id", held_out, F.lit(float(share)).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    growing = sample.where("fold > 0")
    lexicon = learn_lexicon(growing, lexicon_size)
    # Labels of the trees' own rows shaped the lexicon; the calibration rows saw neither.
    fitted = settle(with_features(sample, lexicon, "label, fold").coalesce(4))
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(fitted.where("fold > 0"))
    margin = vector_to_array("rawPrediction")[1]
    calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        boosted.transform(fitted.where("fold = 0")).select("label", margin.alias("margin")))
    scored = calibrator.transform(boosted.transform(with_features(docs, lexicon, "doc_id")).select("doc_id", margin.alias("margin")))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score")))
    return scored.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
