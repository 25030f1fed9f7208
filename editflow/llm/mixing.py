"""Mixing sources to target token shares by entropy balancing.

Every source gets a target number of words. Each document then gets a rate, the
expected number of times the mix takes it, such that the rates meet the targets
while staying as close to one as possible in relative entropy. The solution is
an exponential tilt: a document of ``size`` words in source ``s`` has the rate
``min(max_copies, exp(lambda_s * size / mean size of s))``, and the multipliers
``lambda_s`` solve a convex dual, one equation per source. Newton steps find them;
each step is one distributed aggregate over the distinct sizes of each source.

Rates become whole copies by a rounding that depends on the document's id alone,
so reruns agree. What chance leaves between a source's words and its target is
then closed by changing the copies of a few documents whose sizes fit the gap.

The tables that grow with the corpus are only ever aggregated; what is kept per
source is one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editflow.llm.tables import WORD, settle


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. The targets
    add up to ``share`` of all words. None exceeds ``max_copies`` times its
    source's words; what is cut off is shared among the others by weight, again
    and again until none is above. The window ranks one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(max_copies)
    ranked = settle(sources.select("source", "source_size", weight.alias("weight"), most.alias("most")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source, or is the last
        at_most = F.col("most") <= F.col("weight") * level
        row = ranked.agg(F.sum(F.when(at_most, F.col("most")).otherwise(0.0)).alias("taken"),
                         F.sum(F.when(at_most, 0.0).otherwise(F.col("weight"))).alias("open"),
                         F.count_if(at_most).alias("full")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (share * total - row["taken"]) / row["open"]
    return ranked.select("source", "source_size",
                         F.least(F.col("most"), F.col("weight") * level).alias("target"))


def tilts(sizes: DataFrame, sources: DataFrame, max_copies: int, tolerance: float, max_steps: int) -> DataFrame:
    """Solve for ``lambda``, the multiplier of each source, by safeguarded Newton steps.

    ``sizes`` holds ``source_no``, ``x`` (size over the source's mean) and ``docs``, the
    number of documents of that size. The expected words rise with the multiplier, so
    every step also narrows a bracket, and a Newton step that leaves it is replaced by
    the bracket's middle, or by a longer step while one side is still open.
    """
    state = settle(sources.select(
        "source_no", (F.col("target") / F.col("mean")).alias("goal"), F.lit(0.0).alias("lambda"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(False).alias("done")))
    for _ in range(max_steps):
        tilt = F.exp(F.least(F.col("lambda") * F.col("x"), F.lit(50.0)))
        rate = F.least(F.lit(float(max_copies)), tilt)
        slope = F.when(tilt < max_copies, tilt * F.col("x") * F.col("x")).otherwise(0.0)
        moments = (sizes.join(state.where("not done"), "source_no")
                   .groupBy("source_no").agg(F.sum(F.col("docs") * rate * F.col("x")).alias("got"),
                                             F.sum(F.col("docs") * slope).alias("slope")))
        gap = F.col("got") - F.col("goal")
        low = F.when(gap < 0, F.col("lambda")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("lambda")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("lambda") - gap / F.col("slope"))
        inside = (newton > F.coalesce("new_low", F.lit(float("-inf")))) & (newton < F.coalesce("new_high", F.lit(float("inf"))))
        further = F.coalesce((F.col("new_low") + F.col("new_high")) / 2,
                             F.when(gap < 0, 2 * F.col("lambda") + 1).otherwise(2 * F.col("lambda") - 1))
        near = F.coalesce(F.abs(gap) <= tolerance * F.col("goal"), F.lit(True))
        state = settle(
            state.join(moments, "source_no", "left").withColumns({"new_low": low, "new_high": high})
            .select("source_no", "goal",
                    F.when(F.col("done") | near, F.col("lambda")).when(inside, newton).otherwise(further).alias("lambda"),
                    F.col("new_low").alias("low"), F.col("new_high").alias("high"),
                    (F.col("done") | near).alias("done")))
        if not state.where("not done").limit(1).count():
            break
    return state.select("source_no", "lambda")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_copies: int = 3,
                tolerance: float = 1e-4, max_steps: int = 60, fitting_rounds: int = 6) -> DataFrame:
    """How often the mix takes each row of ``docs``: one row per row.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words the
    mix wants of the source), ``rate``, ``copies`` (0 to ``max_copies``) and ``taken``, the words
    it takes. A null source is a source of its own, a null text has no words and is
    taken once, and repeated rows are weighed each for itself but rounded alike. An
    empty table gives an empty result. Other columns are ignored.
    """
    sized = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("filled"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, max_copies)
    numbered = settle(
        targets.join(totals.select(F.col("source").alias("s"), "filled"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("mean", F.greatest(F.col("source_size"), F.lit(1)) / F.greatest("filled", F.lit(1)))
        .withColumn("source_no", F.xxhash64("source", F.col("source").isNull()))
        .drop("s", "filled"))
    known = sized.join(numbered.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    sizes = settle(known.where("size > 0").groupBy("source_no", "size", "mean").agg(F.count(F.lit(1)).alias("docs"))
                   .select("source_no", (F.col("size") / F.col("mean")).alias("x"), "docs"))
    # A source whose target is all it can give has no finite multiplier: every rate is the most.
    can_give = F.col("source_size") * max_copies * (1 - 1e-9)
    solved = tilts(sizes, numbered.where(F.col("target") < can_give), max_copies, tolerance, max_steps)
    tilt = F.exp(F.least(F.col("lambda") * F.col("size") / F.col("mean"), F.lit(50.0)))
    rate = F.when(F.col("size") == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(float(max_copies)), F.coalesce(tilt, F.lit(float(max_copies)))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    taken = settle(known.join(solved, "source_no", "left").withColumn("rate", rate)
                   .withColumn("copies", F.least(F.lit(max_copies), F.floor(F.col("rate") + chance)).cast("int"))
                   .drop("lambda", "mean"))
    for _ in range(fitting_rounds):
        taken, moved = fitted(taken, max_copies)
        if not moved:
            break
    return taken.select("doc_id", "source", "size", "source_size", "target", "rate", "copies",
                        (F.col("size") * F.col("copies")).alias("taken"))


def fitted(taken: DataFrame, max_copies: int) -> tuple[DataFrame, bool]:
    """Change one document's copies by one in each source where that narrows its gap most.

    Returns the table and whether anything changed. Among equals the smallest id is
    taken; rows that repeat an id and size change together only if that id is unique.
    """
    gaps = (taken.groupBy("source_no").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")))
    way = F.signum("gap").cast("int")
    fits = F.abs(F.abs("gap") - F.col("size"))
    can = (F.col("size") > 0) & (F.col("copies") + way).between(0, max_copies) & (fits < F.abs("gap"))
    chosen = (taken.join(gaps, "source_no").where(can)
              .groupBy("source_no").agg(F.min(F.struct(fits.alias("fits"), "doc_id", way.alias("way"))).alias("best"))
              .select(F.col("source_no").alias("no"), F.col("best.doc_id").alias("chosen"), F.col("best.way").alias("way")))
    chosen = settle(chosen)
    if not chosen.limit(1).count():
        return taken, False
    changed = (taken.join(chosen, (F.col("source_no") == F.col("no")) & (F.col("doc_id") == F.col("chosen")), "left")
               .withColumn("copies", F.col("copies") + F.coalesce("way", F.lit(0))).drop("no", "chosen", "way"))
    return settle(changed), True


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as it is taken, others gone."""
    taken = mix_sources(docs, **settings).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    whole = docs.select(F.struct("*").alias("_doc"))
    return (whole.join(taken, F.col("_doc.doc_id").eqNullSafe(F.col("_id")))
            .select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).select("_doc.*"))
