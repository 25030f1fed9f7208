"""Analytics over typed edits: per-site and per-editor counts, rankings, time series,
quality profiles and duplicates.

Distinct counts and per-key counts are aggregates with a partial step before the
shuffle, so a hot site or editor costs one row per task. Rankings filter on
``row_number`` so Spark inserts a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.classify import edit_type, is_true
from editflow.functions.text import is_ip_address
from editflow.functions.time import (day_of_seconds, event_seconds, hour_of_seconds, seconds_to_timestamp,
                                     to_timestamp_in_unit)
from editflow.operators.joins import join_small
from editflow.operators.ordered import running_total, with_previous
from editflow.schemas import EDIT_FIELDS
from editflow.session import ensure_checkpoint_dir


def _rows() -> Column:
    return F.count(F.lit(1))


def _flagged() -> Column:
    return is_true(F.col("bot"))


def counts_by_server(edits: DataFrame) -> DataFrame:
    """Edits and distinct editors per site and class; a null site is its own group."""
    return (edits.withColumn("edit_type", edit_type(F.col("bot")))
            .groupBy("server_name", "edit_type")
            .agg(_rows().alias("edits"), F.countDistinct("user").alias("editors")))


def top_pages(edits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most edited titles of every site, ties by title, with their flagged edits."""
    pages = (edits.where(F.col("server_name").isNotNull() & F.col("title").isNotNull())
             .groupBy("server_name", "title")
             .agg(_rows().alias("edits"), F.count_if(_flagged()).alias("bot_edits")))
    rank = F.row_number().over(Window.partitionBy("server_name")
                               .orderBy(F.col("edits").desc(), F.col("title")))
    return (pages.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("server_name", "rank", "title", "edits", "bot_edits"))


def editor_totals(edits: DataFrame) -> DataFrame:
    """Per non-null user: edits, flagged edits, distinct sites and first and last timestamp."""
    return (edits.where(F.col("user").isNotNull())
            .groupBy("user")
            .agg(_rows().alias("edits"), F.count_if(_flagged()).alias("flagged_edits"),
                 F.countDistinct("server_name").alias("sites"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def top_editors(edits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most active users, ties by name; the ordering keeps a top-k per task."""
    top = editor_totals(edits).orderBy(F.col("edits").desc(), F.col("user")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("edits").desc(), F.col("user")))
    return top.select(rank.alias("rank"), "user", "edits", "flagged_edits", "sites",
                      "first_ts", "last_ts")


def distinct_editors_per_server(edits: DataFrame) -> DataFrame:
    """Per site: edits, distinct editors, and distinct editors with a flagged edit there."""
    per_user = (edits.where(F.col("server_name").isNotNull()).groupBy("server_name", "user")
                .agg(_rows().alias("n"), F.max(_flagged()).alias("flagged")))
    return (per_user.groupBy("server_name")
            .agg(F.sum("n").alias("edits"), F.count("user").alias("editors"),
                 F.count_if(F.col("flagged") & F.col("user").isNotNull()).alias("flagged_editors")))


def editor_activity_histogram(edits: DataFrame) -> DataFrame:
    """Users and their edits per power-of-two bucket of edits per user, by flag.

    The bucket is the bit length of the count minus one, exact for every count.
    """
    per_user = (edits.where(F.col("user").isNotNull())
                .groupBy("user")
                .agg(_rows().alias("edits"), F.max(_flagged()).alias("is_flagged")))
    bucket = (F.length(F.bin(F.col("edits"))) - 1).cast("int")
    return (per_user.groupBy(bucket.alias("bucket"), "is_flagged")
            .agg(_rows().alias("users"), F.sum("edits").cast("bigint").alias("edits")))


def flag_conflict_users(edits: DataFrame) -> DataFrame:
    """Users with both flagged and unflagged edits, with counts by flag."""
    per_user = (edits.where(F.col("user").isNotNull())
                .groupBy("user")
                .agg(F.count_if(F.col("bot")).alias("true_edits"),
                     F.count_if(~F.col("bot")).alias("false_edits"),
                     F.count_if(F.col("bot").isNull()).alias("null_edits")))
    return (per_user.where((F.col("true_edits") > 0) & (F.col("false_edits") > 0))
            .withColumn("share_true",
                        F.col("true_edits") / (F.col("true_edits") + F.col("false_edits"))))


def duplicate_edits(edits: DataFrame) -> DataFrame:
    """Groups of two or more identical rows (null matching null) with their copies."""
    return (edits.groupBy(*EDIT_FIELDS).agg(_rows().alias("copies"))
            .where(F.col("copies") >= 2))


def dedup_edits(edits: DataFrame) -> DataFrame:
    """Exactly one row per distinct combination of the five columns."""
    return edits.select(*EDIT_FIELDS).dropDuplicates()


def _event_hour(edits: DataFrame) -> DataFrame:
    return (edits.where(F.col("timestamp").isNotNull())
            .withColumn("window_start", hour_of_seconds(F.col("timestamp")))
            .withColumn("edit_type", edit_type(F.col("bot"))))


def hourly_counts(edits: DataFrame) -> DataFrame:
    """Edits and distinct editors per UTC hour of event time (epoch seconds) and class."""
    return (_event_hour(edits).groupBy("window_start", "edit_type")
            .agg(_rows().alias("edits"), F.countDistinct("user").alias("editors")))


def sliding_window_counts(edits: DataFrame, width: str = "1 hour",
                          slide: str = "15 minutes") -> DataFrame:
    """Edits per class over windows of ``width`` starting every ``slide`` from midnight UTC."""
    timed = (edits.where(F.col("timestamp").isNotNull())
             .select(seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
                     edit_type(F.col("bot")).alias("edit_type")))
    return (timed.groupBy(F.window("event_time", width, slide).alias("w"), "edit_type")
            .agg(_rows().alias("edits"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "edit_type", "edits"))


def cumulative_hourly_counts(edits: DataFrame, hours_per_bucket: int = 1 << 16) -> DataFrame:
    """Hourly edits per class with their running total across the hours.

    The running sum windows over the hourly aggregate in blocks of
    ``hours_per_bucket`` hours, carrying earlier blocks' totals, so that hours
    spread far apart (epoch milliseconds read as seconds) never pile into one
    task per class.
    """
    hourly = (_event_hour(edits)
              .groupBy("window_start", "edit_type").agg(_rows().alias("edits")))
    block = F.floor(F.unix_seconds("window_start") / (3600 * hours_per_bucket))
    return (running_total(hourly, ["edit_type"], ["window_start"], "edits", block, "running_edits")
            .withColumn("running_edits", F.col("running_edits").cast("bigint"))
            .select("window_start", "edit_type", "edits", "running_edits"))


def server_rank(edits: DataFrame) -> DataFrame:
    """Sites by edit volume (dense rank, busiest 1) with their flagged share.

    The rank orders the per-site aggregate, one row per site, in one window; the
    number of sites is small next to the number of edits.
    """
    per_site = (edits.where(F.col("server_name").isNotNull())
                .groupBy("server_name")
                .agg(_rows().alias("edits"), F.count_if(_flagged()).alias("bot_edits")))
    rank = F.dense_rank().over(Window.orderBy(F.col("edits").desc()))
    return per_site.select("server_name", "edits", "bot_edits",
                           (F.col("bot_edits") / F.col("edits")).alias("bot_share"),
                           rank.cast("int").alias("rank"))


def null_profile(edits: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values; ``*`` for whole rows."""
    any_null = F.lit(False)
    for name in EDIT_FIELDS:
        any_null = any_null | F.col(name).isNull()
    aggs = [_rows().alias("rows"), F.count_if(any_null).alias("nulls_all"),
            F.countDistinct(F.struct(*EDIT_FIELDS)).alias("distinct_all")]
    for name in EDIT_FIELDS:
        aggs += [F.count_if(F.col(name).isNull()).alias(f"nulls_{name}"),
                 F.countDistinct(name).alias(f"distinct_{name}")]
    wide = edits.agg(*aggs)
    stacked = [F.struct(F.lit(name).alias("column_name"), F.col("rows"),
                        F.col(f"nulls_{name}").alias("nulls"),
                        F.col(f"distinct_{name}").alias("distinct_values"))
               for name in EDIT_FIELDS]
    stacked.append(F.struct(F.lit("*").alias("column_name"), F.col("rows"),
                            F.col("nulls_all").alias("nulls"),
                            F.col("distinct_all").alias("distinct_values")))
    return wide.select(F.explode(F.array(*stacked)).alias("p")).select("p.*")


def timestamp_units(edits: DataFrame) -> DataFrame:
    """Rows per apparent epoch unit of ``timestamp``, with the range in values and in time."""
    ts = F.col("timestamp")
    unit = (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when((ts >= 10**9) & (ts < 10**11), "seconds")
            .when((ts >= 10**12) & (ts < 10**14), "milliseconds")
            .otherwise("other"))
    per_unit = (edits.withColumn("unit", unit).groupBy("unit")
                .agg(_rows().alias("rows"), F.min(ts).alias("min_value"),
                     F.max(ts).alias("max_value")))

    def as_time(value: Column) -> Column:
        return (F.when(F.col("unit") == "seconds", to_timestamp_in_unit(value, "s"))
                .when(F.col("unit") == "milliseconds", to_timestamp_in_unit(value, "ms")))

    return per_unit.select("unit", "rows", "min_value", "max_value",
                           as_time(F.col("min_value")).alias("first_time"),
                           as_time(F.col("max_value")).alias("last_time"))


def daily_bot_share_change(edits: DataFrame, days_per_bucket: int = 4096) -> DataFrame:
    """Per UTC day: edits, flagged edits, their share and its change from the previous
    day with data.

    The previous day is found over the daily aggregate in blocks of days, so
    that days spread far apart (epoch milliseconds read as seconds) are not
    ordered in a single task.
    """
    daily = (edits.where(F.col("timestamp").isNotNull())
             .groupBy(day_of_seconds(F.col("timestamp")).alias("day"))
             .agg(_rows().alias("edits"), F.count_if(_flagged()).alias("bot_edits"))
             .withColumn("bot_share", F.col("bot_edits") / F.col("edits")))
    block = F.floor(F.unix_date("day") / days_per_bucket)
    stepped = with_previous(daily, [], ["day"], ["bot_share"], block)
    return stepped.select("day", "edits", "bot_edits", "bot_share",
                          (F.col("bot_share") - F.col("prev_bot_share")).alias("change"))


def edit_burst_hours(edits: DataFrame, start: datetime = datetime(2026, 3, 2, tzinfo=timezone.utc),
                     end: datetime = datetime(2026, 3, 9, tzinfo=timezone.utc),
                     sigmas: float = 3.0) -> DataFrame:
    """Site hours whose edits exceed the site's hourly mean by more than ``sigmas``
    population standard deviations, over every hour of the period (empty hours count 0).

    Empty hours add nothing to the sums, so only hours with edits are materialised;
    the variance comes from exact integer sums. The hourly counts (sites times
    hours, small) are checkpointed once and both the per-site statistics and
    the comparison read them.
    """
    ensure_checkpoint_dir(edits.sparkSession)
    lo, hi = int(start.timestamp()), int(end.timestamp())
    hours = (hi - lo) // 3600
    hourly = (edits.where(F.col("server_name").isNotNull() & (F.col("timestamp") >= lo)
                          & (F.col("timestamp") < hi))
              .groupBy("server_name", hour_of_seconds(F.col("timestamp")).alias("window_start"))
              .agg(_rows().alias("edits"))
              .checkpoint())
    per_site = (hourly.groupBy("server_name")
                .agg(F.sum("edits").cast("decimal(38,0)").alias("s"),
                     F.sum(F.col("edits") * F.col("edits")).cast("decimal(38,0)").alias("q"))
                .select("server_name", (F.col("s").cast("double") / hours).alias("mean"),
                        F.sqrt((F.col("q") * hours - F.col("s") * F.col("s")).cast("double")
                               / (hours * hours)).alias("stddev")))
    return (join_small(hourly, per_site, "server_name")
            .where(F.col("edits") > F.col("mean") + sigmas * F.col("stddev"))
            .select("server_name", "window_start", "edits", "mean", "stddev"))


def page_first_editors(edits: DataFrame) -> DataFrame:
    """Per page: first timestamp, the least user editing then, distinct editors and edits."""
    complete = F.col("server_name").isNotNull() & F.col("title").isNotNull() & \
        F.col("user").isNotNull() & F.col("timestamp").isNotNull()
    per_user = (edits.where(complete).groupBy("server_name", "title", "user")
                .agg(F.min("timestamp").alias("timestamp"), _rows().alias("n")))
    return (per_user.groupBy("server_name", "title")
            .agg(F.min(F.struct("timestamp", "user")).alias("_first"),
                 _rows().alias("editors"), F.sum("n").alias("edits"))
            .select("server_name", "title", F.col("_first.timestamp").alias("first_ts"),
                    F.col("_first.user").alias("first_user"), "editors", "edits"))


def editor_retention(edits: DataFrame) -> DataFrame:
    """How many editors of each cohort (day of the first edit, flagged or not) edit again, by days since then.

    The windows run over one row per user and day with edits.
    """
    days = (edits.where(F.col("user").isNotNull())
            .select("user", day_of_seconds(event_seconds(F.col("timestamp"))).alias("day"), _flagged().alias("flagged"))
            .where(F.col("day").isNotNull()).groupBy("user", "day").agg(F.max("flagged").alias("flagged")))
    user = Window.partitionBy("user")
    later = (days.select(F.min("day").over(user).alias("cohort_day"), F.max("flagged").over(user).alias("is_flagged"), "day")
             .groupBy("cohort_day", "is_flagged", F.date_diff("day", "cohort_day").alias("days_later"))
             .agg(_rows().alias("editors")))
    whole = F.max(F.when(F.col("days_later") == 0, F.col("editors"))).over(Window.partitionBy("cohort_day", "is_flagged"))
    return (later.withColumn("cohort_editors", whole)
            .withColumn("share", F.col("editors") / F.col("cohort_editors")))


def logged_out_share(edits: DataFrame) -> DataFrame:
    """Per site: edits, edits and distinct editors under an IP address, and their share."""
    address = is_ip_address(F.col("user"))
    return (edits.where(F.col("server_name").isNotNull())
            .groupBy("server_name")
            .agg(_rows().alias("edits"), F.count_if(address).alias("logged_out_edits"),
                 F.countDistinct(F.when(address, F.col("user"))).alias("logged_out_editors"))
            .withColumn("logged_out_share", F.col("logged_out_edits") / F.col("edits")))


def site_daily_bot_share(edits: DataFrame) -> DataFrame:
    """Per site and UTC day: edits, flagged edits, their share and its change from the
    site's previous day with edits. The window runs over the per-site daily
    aggregate, a few rows per site."""
    daily = (edits.where(F.col("server_name").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("server_name", day_of_seconds(F.col("timestamp")).alias("day"))
             .agg(_rows().alias("edits"), F.count_if(_flagged()).alias("bot_edits"))
             .withColumn("bot_share", F.col("bot_edits") / F.col("edits")))
    previous = F.lag("bot_share").over(Window.partitionBy("server_name").orderBy("day"))
    return daily.withColumn("change", F.col("bot_share") - previous)
