"""Approximate and sampled answers in bounded memory per task.

HyperLogLog sketches for distinct counts are mergeable: partial sketches are
built before the shuffle and unioned after it. Quantiles use Spark's mergeable
quantile summaries, and frequent pages its frequent-items sketches.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.functions.classify import is_true
from editflow.functions.time import hour_of_seconds

# log2 of the HyperLogLog register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_editors(edits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per site: exact rows and a sketch estimate of distinct users."""
    return (edits.where(F.col("server_name").isNotNull() & F.col("user").isNotNull())
            .groupBy("server_name")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).alias("editors_estimate")))


def hourly_page_sketches(edits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC hour of event time: exact rows and a HyperLogLog sketch (binary) of
    the distinct pages, a site and title pair hashed to 64 bits. Sketches can be
    stored and merged later into any coarser period (``merge_page_sketches``)."""
    complete = (F.col("server_name").isNotNull() & F.col("title").isNotNull()
                & F.col("timestamp").isNotNull())
    return (edits.where(complete)
            .groupBy(hour_of_seconds(F.col("timestamp")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.hll_sketch_agg(F.xxhash64("server_name", "title"), lg_k).alias("sketch")))


def merge_page_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge hourly page sketches into ``period`` (a column over ``window_start``),
    with the summed rows and the merged estimate of distinct pages."""
    return (sketches.groupBy(period.alias("period"))
            .agg(F.sum("edits").cast("bigint").alias("edits"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("pages_estimate")))


def approx_hourly_distinct_pages(edits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC hour of event time: exact rows and a sketch estimate of distinct pages."""
    return (hourly_page_sketches(edits, lg_k)
            .select("window_start", "edits", F.hll_sketch_estimate("sketch").alias("pages_estimate")))


def approx_editor_quantiles(edits: DataFrame, quantiles=QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of edits per user, with the exact number of users.

    ``accuracy`` bounds the rank error at 1/accuracy of the users.
    """
    per_user = edits.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    summary = per_user.agg(F.count(F.lit(1)).alias("users"),
                           F.percentile_approx("n", list(quantiles), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in quantiles]).alias("p"),
                         F.col("q").alias("edits"))
    return (summary.select("users", F.explode(pairs).alias("z"))
            .select(F.col("z.p").alias("p"), "users", F.col("z.edits").cast("bigint").alias("edits")))


def heavy_hitter_pages(edits: DataFrame, support: float = 0.001, tracked: int = 10_000) -> DataFrame:
    """Pages with at least ``support`` of all edits, in one pass of bounded memory.

    Every task keeps a frequent-items sketch of ``tracked`` pages, and the sketches are
    merged. An estimate is never below the true count and at most 3.5 / ``tracked`` of all
    edits above it, so no page is missed.
    """
    # A sketch takes plain strings: the site's length tells where the title begins.
    page = F.concat(F.char_length("server_name"), F.lit(" "), F.col("server_name"), F.col("title"))
    found = (edits.where(F.col("server_name").isNotNull() & F.col("title").isNotNull())
             .select(page.alias("page"))
             .agg(F.call_function("approx_top_k", F.col("page"), F.lit(int(2 / support)), F.lit(tracked)).alias("top"),
                  F.count(F.lit(1)).alias("total"))
             .select(F.inline("top"), "total"))
    length = F.substring_index("item", " ", 1).cast("int")
    rest = F.substring(F.col("item"), F.char_length(length.cast("string")) + 2, F.char_length("item"))
    return (found.where(F.col("count") >= F.col("total") * support)
            .select(F.substring(rest, F.lit(1), length).alias("server_name"),
                    F.substring(rest, length + 1, F.char_length(rest)).alias("title"),
                    F.col("count").alias("edits_estimate")))


def sampled_bot_share(edits: DataFrame, fraction: float = 0.01, z: float = 1.959964,
                      seed: int | None = None) -> DataFrame:
    """Flagged share from a Bernoulli sample of ``fraction`` of the rows, with a
    Wilson score interval at the confidence ``z`` gives."""
    sample = edits.select("bot").sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_true(F.col("bot"))).alias("k"))
    n, k = F.col("n"), F.col("k")
    p = k / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    has = n > 0
    return counts.select(n.alias("sampled_rows"), F.when(has, p).alias("bot_share_estimate"),
                         F.when(has, F.least(centre - half, p)).alias("lower"),
                         F.when(has, F.greatest(centre + half, p)).alias("upper"))
