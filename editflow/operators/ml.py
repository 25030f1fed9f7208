"""Behavioural models of editors: bot classification, clustering, flag imputation and
an hourly volume forecast.

Features are per-user aggregates computed by Spark; models are Spark ML
estimators trained on the per-user table, which is one row per editor and so
far smaller than the edits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.functions.classify import edit_type
from editflow.functions.time import event_seconds, hour_of_seconds
from editflow.session import ensure_checkpoint_dir

FEATURES = ("log_edits", "sites", "top_site_share", "title_ratio", "entity_title_share",
            "namespace_share", "hour_spread", "night_share", "edits_per_active_hour",
            "repeat_share", "has_time_share")
HOLDOUT_FRACTION = 0.2


def editor_features(edits: DataFrame) -> DataFrame:
    """One row per non-null user with behavioural features; the flag and the name's text
    are not used."""
    rows = edits.where(F.col("user").isNotNull())
    ts = event_seconds(F.col("timestamp"))
    active_hour = F.floor(ts / 3600)
    hour_of_day = F.pmod(active_hour, F.lit(24))
    # Counts of distinct values are features, not reported figures, so sketches
    # (and a bit set for the 24 hours of the day) keep this one partial
    # aggregate, with no expansion of the rows per distinct count.
    per_user = (rows.groupBy("user")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.approx_count_distinct("server_name").alias("sites"),
                     F.approx_count_distinct(F.xxhash64("server_name", "title")).alias("pages"),
                     F.count_if(F.col("title").rlike(r"^Q[0-9]+$")).alias("entity_titles"),
                     F.count_if(F.col("title").contains(":")).alias("namespaced"),
                     F.bit_count(F.coalesce(F.bit_or(F.pow(F.lit(2), hour_of_day).cast("bigint")), F.lit(0)))
                     .alias("hours_of_day"),
                     F.count_if(hour_of_day < 6).alias("night"),
                     F.approx_count_distinct(active_hour).alias("active_hours"),
                     F.count(ts).alias("timed")))
    top_site = (rows.groupBy("user", "server_name").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("user").agg(F.max("c").alias("top_site")))
    n = F.col("n")
    return (per_user.join(top_site, "user")
            .select("user", n.alias("edits"),
                    F.log1p(n).alias("log_edits"),
                    F.col("sites").cast("double").alias("sites"),
                    (F.col("top_site") / n).alias("top_site_share"),
                    F.least(F.col("pages") / n, F.lit(1.0)).alias("title_ratio"),
                    (F.col("entity_titles") / n).alias("entity_title_share"),
                    (F.col("namespaced") / n).alias("namespace_share"),
                    (F.col("hours_of_day") / 24.0).alias("hour_spread"),
                    (F.col("night") / n).alias("night_share"),
                    (F.col("timed") / F.greatest(F.col("active_hours"), F.lit(1))).alias("edits_per_active_hour"),
                    F.greatest(1 - F.col("pages") / n, F.lit(0.0)).alias("repeat_share"),
                    (F.col("timed") / n).alias("has_time_share")))


def editor_labels(edits: DataFrame) -> DataFrame:
    """Per user with at least one non-null flag: true when more than half of the flags are."""
    return (edits.where(F.col("user").isNotNull() & F.col("bot").isNotNull())
            .groupBy("user")
            .agg((F.count_if(F.col("bot")) * 2 > F.count(F.lit(1))).alias("label")))


def _unit_hash(user: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the user and the seed."""
    return (F.xxhash64(user, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def bot_classifier(edits: DataFrame, seed: int = 7, holdout: float = HOLDOUT_FRACTION) -> DataFrame:
    """Score every editor with the probability of being a bot.

    A gradient-boosted tree model is trained on labelled users outside the
    held-out fifth; every user is scored. Columns: user, label (null if
    unlabelled), held_out and probability.
    """
    ensure_checkpoint_dir(edits.sparkSession)
    features = editor_features(edits).join(editor_labels(edits), "user", "left")
    # Written once to the shared folder: training passes over it many times and
    # scoring reads it again, and none of that should recompute the aggregates.
    features = features.withColumn(
        "held_out", F.col("label").isNotNull() & (_unit_hash(F.col("user"), seed) < holdout)).checkpoint()
    train = (features.where(F.col("label").isNotNull() & ~F.col("held_out"))
             .withColumn("y", F.col("label").cast("double")))
    model = Pipeline(stages=[
        _assembler(),
        GBTClassifier(featuresCol="features", labelCol="y", maxIter=20, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(features)
    return scored.select("user", "label", "held_out",
                         vector_to_array("probability")[1].alias("probability"))


def editor_clusters(edits: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means groups of editors over standardised behavioural features, with each
    group's size and flagged share for review."""
    ensure_checkpoint_dir(edits.sparkSession)
    features = editor_features(edits).join(editor_labels(edits), "user", "left").checkpoint()
    model = Pipeline(stages=[
        _assembler().setOutputCol("raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(features)
    clustered = model.transform(features).select("user", "edits", "label", "cluster", *FEATURES)
    summary = (clustered.groupBy("cluster")
               .agg(F.count(F.lit(1)).alias("cluster_users"),
                    F.avg(F.col("label").cast("double")).alias("cluster_flagged_share")))
    return (clustered.join(summary, "cluster")
            .select("user", F.col("cluster").cast("int").alias("cluster"), "edits", "label",
                    "cluster_users", "cluster_flagged_share"))


def bot_flag_imputation(edits: DataFrame, threshold: float = 0.5, seed: int = 7) -> DataFrame:
    """Fill missing flags from the editor model, then recount Bot and Human.

    A null flag of a known user takes the model's call for that user; a null
    flag without a user stays Human. One row per class: count after imputation,
    observed (rows already carrying that class) and imputed (null flags filled
    into it).
    """
    scores = bot_classifier(edits, seed=seed, holdout=0.0).select("user", "probability")
    # One row per user and flag value before the join, so a prolific account is
    # a single row rather than a hot join key.
    per_user = edits.groupBy("user", "bot").agg(F.count(F.lit(1)).alias("n"))
    filled = (per_user.join(scores, "user", "left")
              .withColumn("imputed", F.col("bot").isNull())
              .withColumn("bot_filled",
                          F.coalesce(F.col("bot"), F.coalesce(F.col("probability") > threshold,
                                                             F.lit(False)))))
    return (filled.groupBy(edit_type(F.col("bot_filled")).alias("edit_type"))
            .agg(F.sum("n").cast("bigint").alias("count"),
                 F.sum(F.when(~F.col("imputed"), F.col("n")).otherwise(0)).cast("bigint").alias("observed"),
                 F.sum(F.when(F.col("imputed"), F.col("n")).otherwise(0)).cast("bigint").alias("imputed")))


def edit_volume_forecast(edits: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Hourly Bot and Human forecasts for the ``horizon_hours`` after the last hour with data.

    Each forecast is the mean count at the same UTC hour of day over the history
    (empty hours count 0), scaled by the ratio of the last day's volume to the
    mean daily volume; ``lower`` and ``upper`` add two standard deviations of
    that hour's history.
    """
    ts = event_seconds(F.col("timestamp"))
    timed = (edits.where(ts.isNotNull())
             .select(F.floor(ts / 3600).alias("h"), edit_type(F.col("bot")).alias("edit_type")))
    hourly = timed.groupBy("h", "edit_type").agg(F.count(F.lit(1)).alias("n"))
    bounds = timed.agg(F.min("h").alias("first_h"), F.max("h").alias("last_h"))
    first_h, last_h = bounds.select("first_h").scalar(), bounds.select("last_h").scalar()
    days = F.greatest((last_h - first_h + 1) / 24.0, F.lit(1.0))
    by_hod = (hourly.groupBy(F.pmod("h", F.lit(24)).alias("hod"), "edit_type")
              .agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("q"),
                   F.sum(F.when(F.col("h") > last_h - 24, F.col("n")).otherwise(0)).alias("recent")))
    mean = F.col("s") / days
    sd = F.sqrt(F.greatest(F.col("q") / days - mean * mean, F.lit(0.0)))
    per_type = by_hod.groupBy("edit_type").agg(
        (F.sum("recent") / F.greatest(F.sum("s") / days, F.lit(1e-9))).alias("level"))
    profile = by_hod.join(per_type, "edit_type").select(
        "hod", "edit_type", (mean * F.col("level")).alias("forecast"), sd.alias("sd"))
    horizon = (edits.sparkSession.range(1, horizon_hours + 1)
               .select((F.col("id") + last_h).alias("h")))
    return (horizon.join(profile, F.pmod(horizon.h, F.lit(24)) == profile.hod)
            .select(hour_of_seconds(F.col("h") * 3600).alias("window_start"), "edit_type",
                    "forecast", F.greatest(F.col("forecast") - 2 * F.col("sd"), F.lit(0.0)).alias("lower"),
                    (F.col("forecast") + 2 * F.col("sd")).alias("upper")))


