"""Jobs over the landed edit table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from editflow.operators import edits as ops
from editflow.operators import ml, pages, sessions, sketches
from editflow.operators.graph import co_edit_components as _components
from editflow.operators.metrics import bot_share as _bot_share
from editflow.operators.metrics import classify_edits, count_by_type
from editflow.session import run_dir
from editflow.sources.tables import read_table
from editflow.sources.topic import json_messages, write_messages
from editflow.schemas import EDIT_FIELDS

log = logging.getLogger(__name__)


def _edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edits")


def edit_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Edits per class."""
    return count_by_type(classify_edits(_edits(spark, folder).select("bot")))


def bot_share(spark: SparkSession, folder: str) -> DataFrame:
    """One row: Bot and Human counts, total and shares."""
    return _bot_share(_edits(spark, folder))


def counts_by_server(spark, folder):
    """Edits and editors per site and class."""
    return ops.counts_by_server(_edits(spark, folder))


def top_pages(spark, folder):
    """Ten most edited pages per site."""
    return ops.top_pages(_edits(spark, folder))


def top_editors(spark, folder):
    """The hundred most active editors."""
    return ops.top_editors(_edits(spark, folder))


def distinct_editors_per_server(spark, folder):
    """Exact distinct editors and flagged editors per site."""
    return ops.distinct_editors_per_server(_edits(spark, folder))


def editor_activity_histogram(spark, folder):
    """Users per power-of-two bucket of edits, by flag."""
    return ops.editor_activity_histogram(_edits(spark, folder))


def flag_conflict_users(spark, folder):
    """Users with both flagged and unflagged edits."""
    return ops.flag_conflict_users(_edits(spark, folder))


def duplicate_edits(spark, folder):
    """Edits delivered more than once."""
    return ops.duplicate_edits(_edits(spark, folder))


def dedup_edits(spark, folder):
    """The edit table without repeated deliveries, written and read back."""
    path = run_dir(spark, "dedup_edits") + "/edits"
    ops.dedup_edits(_edits(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select(*EDIT_FIELDS)


def hourly_bot_counts(spark, folder):
    """Edits and editors per event hour and class."""
    return ops.hourly_counts(_edits(spark, folder))


def sliding_window_counts(spark, folder):
    """Edits per class over one-hour windows sliding every fifteen minutes."""
    return ops.sliding_window_counts(_edits(spark, folder))


def cumulative_hourly_counts(spark, folder):
    """Hourly edits per class with running totals."""
    return ops.cumulative_hourly_counts(_edits(spark, folder))


def server_rank(spark, folder):
    """Sites ranked by volume with flagged share."""
    return ops.server_rank(_edits(spark, folder))


def edit_null_profile(spark, folder):
    """Nulls and distinct values per column."""
    return ops.null_profile(_edits(spark, folder))


def timestamp_unit_profile(spark, folder):
    """Rows per apparent timestamp unit."""
    return ops.timestamp_units(_edits(spark, folder))


def editor_sessions(spark, folder):
    """Editor sessions split by thirty minutes of silence."""
    return sessions.editor_sessions(_edits(spark, folder))


def session_stats_by_type(spark, folder):
    """Session length and size for flagged and other editors."""
    return sessions.session_stats_by_type(_edits(spark, folder))


def edit_burst_hours(spark, folder):
    """Site hours more than three standard deviations above the site's hourly mean."""
    return ops.edit_burst_hours(_edits(spark, folder))


def daily_bot_share_change(spark, folder):
    """Daily flagged share and its change."""
    return ops.daily_bot_share_change(_edits(spark, folder))


def page_first_editors(spark, folder):
    """First editor, distinct editors and edits per page."""
    return ops.page_first_editors(_edits(spark, folder))


def logged_out_share(spark, folder):
    """Share of editing by IP-address editors per site."""
    return ops.logged_out_share(_edits(spark, folder))


def approx_distinct_editors(spark, folder):
    """Sketch estimate of distinct editors per site."""
    return sketches.approx_distinct_editors(_edits(spark, folder))


def approx_editor_quantiles(spark, folder):
    """Estimated quantiles of edits per editor."""
    return sketches.approx_editor_quantiles(_edits(spark, folder))


def heavy_hitter_pages(spark, folder):
    """Pages with at least a thousandth of all edits."""
    return sketches.heavy_hitter_pages(_edits(spark, folder))


def sampled_bot_share(spark, folder):
    """Flagged share from a one-percent sample with a 95% interval."""
    return sketches.sampled_bot_share(_edits(spark, folder))


def approx_hourly_distinct_pages(spark, folder):
    """Sketch estimate of distinct pages per hour."""
    return sketches.approx_hourly_distinct_pages(_edits(spark, folder))


def co_edit_components(spark, folder):
    """Communities of editors linked by co-edited pages."""
    return _components(_edits(spark, folder))


def bot_classifier(spark, folder):
    """Bot probability for every editor from behaviour."""
    return ml.bot_classifier(_edits(spark, folder))


def editor_clusters(spark, folder):
    """Behavioural clusters of editors."""
    return ml.editor_clusters(_edits(spark, folder))


def bot_flag_imputation(spark, folder):
    """Bot and Human recount with missing flags imputed."""
    return ml.bot_flag_imputation(_edits(spark, folder))


def edit_volume_forecast(spark, folder):
    """Hourly Bot and Human forecast for the day after the data."""
    return ml.edit_volume_forecast(_edits(spark, folder))


def edits_to_topic(spark, folder):
    """Every edit as an unkeyed JSON message, written to a folder standing in for the topic."""
    path = run_dir(spark, "edits_to_topic") + "/messages"
    written = write_messages(json_messages(_edits(spark, folder), list(EDIT_FIELDS)), path)
    log.info("edits_to_topic wrote %d messages to %s", written, path)
    return spark.read.parquet(path).select("value")


def site_bot_share_trend(spark, folder):
    """Daily flagged share per site and its change from the site's previous day."""
    return ops.site_daily_bot_share(_edits(spark, folder))


def editor_retention(spark, folder):
    """How many new editors come back on later days, flagged and others apart."""
    return ops.editor_retention(_edits(spark, folder))


def bot_follow_ups(spark, folder):
    """Per site, how many edits by people a bot follows up on the same page, and how soon."""
    return pages.bot_follow_ups(_edits(spark, folder))


def page_surges(spark, folder):
    """Pages that several people edit within one hour."""
    return pages.page_surges(_edits(spark, folder))
