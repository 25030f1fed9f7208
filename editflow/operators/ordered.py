"""Order-dependent operators that stay parallel when one key holds much of the data.

A window partitioned only by a key sends all of that key's rows to one task.
A capture, a topic partition or a busy bot account can hold a large share of
all rows, so these helpers window over (key, bucket) instead, where the bucket
is a coarse function of the ordering column. What crosses a bucket boundary is
carried by a small table of per-bucket summaries (one row per key and bucket),
windowed per key, and joined back on (key, bucket), the partitioning the big
side already has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _order_key(order: Sequence[str]) -> Column:
    return F.struct(*_cols(order)) if len(order) > 1 else F.col(order[0])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the same keys.

    Rows are ordered by ``order``, which must be non-null and unique within the
    keys (ties would make "previous" ambiguous). The first row of a key gets
    nulls. ``bucket`` must be non-decreasing in ``order``.

    The last row of every bucket is taken from the same windowed pass; the bucket
    summaries are one row per key and bucket. Spark reads and shuffles the input once
    if the keys are known to hold no nulls and no columns but these are used.
    """
    carried = list(dict.fromkeys([*order, *columns]))
    local = Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
    staged = df.withColumn(_BUCKET, bucket).where(F.col(_BUCKET).isNotNull())
    for name in carried:
        staged = staged.withColumn(f"_lag_{name}", F.lag(name).over(local))
    staged = (staged.withColumn("_first_in_bucket", F.col(f"_lag_{order[0]}").isNull())
              .withColumn("_last_in_bucket", F.lead(order[0]).over(local).isNull()))

    per_key = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = (staged.where(F.col("_last_in_bucket"))
             .select(*keys, _BUCKET, F.struct(*_cols(carried)).alias("_last"))
             .select(*keys, _BUCKET, F.lag("_last").over(per_key).alias("_carry")))

    joined = staged.join(carry, [*keys, _BUCKET], "left")
    for name in carried:
        joined = joined.withColumn(
            f"{prefix}{name}",
            F.when(F.col("_first_in_bucket"), F.col(f"_carry.{name}")).otherwise(F.col(f"_lag_{name}")))
    drop = [f"_lag_{n}" for n in carried] + ["_first_in_bucket", "_last_in_bucket", "_carry", _BUCKET]
    keep_prev = {f"{prefix}{n}" for n in columns}
    drop += [f"{prefix}{n}" for n in carried if f"{prefix}{n}" not in keep_prev]
    return joined.drop(*drop)


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], bucket: Column, suffix: str = "_so_far") -> DataFrame:
    """Add ``<c>_so_far``: the last non-null value of each column up to and including
    the current row, in ``order`` within the keys.

    Rows with equal ordering values all see the value after the last of them,
    as a RANGE frame does.
    """
    running = (Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys, _BUCKET)
    staged = df.withColumn(_BUCKET, bucket)
    for name in columns:
        staged = (staged.withColumn(f"_local_{name}", F.last(name, ignorenulls=True).over(running))
                  .withColumn(f"_bucket_last_{name}", F.last(name, ignorenulls=True).over(
                      whole.orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding,
                                                               Window.unboundedFollowing))))
    staged = staged.withColumn("_rank_in_bucket", F.row_number().over(
        Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))))

    earlier = (Window.partitionBy(*keys).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (staged.where(F.col("_rank_in_bucket") == 1)
             .select(*keys, _BUCKET,
                     *[F.last(f"_bucket_last_{n}", ignorenulls=True).over(earlier).alias(f"_carry_{n}")
                       for n in columns])
             .where(reduce(or_, [F.col(f"_carry_{n}").isNotNull() for n in columns])))

    joined = staged.join(carry, [*keys, _BUCKET], "left")
    for name in columns:
        joined = joined.withColumn(f"{name}{suffix}",
                                   F.coalesce(F.col(f"_local_{name}"), F.col(f"_carry_{name}")))
    return joined.drop(_BUCKET, "_rank_in_bucket", *[f"_local_{n}" for n in columns],
                       *[f"_bucket_last_{n}" for n in columns], *[f"_carry_{n}" for n in columns])


def segment_start(df: DataFrame, keys: Sequence[str], order: str, starts: Column,
                  bucket: Column, name: str = "segment_start") -> DataFrame:
    """Add the ordering value of the latest row at or before each row where ``starts``
    holds: the start of the segment (session, run) the row belongs to."""
    marked = df.withColumn("_start_at", F.when(starts, F.col(order)))
    filled = fill_forward(marked, keys, [order], ["_start_at"], bucket)
    return filled.withColumnRenamed("_start_at_so_far", name).drop("_start_at")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  bucket: Column | None = None, name: str = "running_total") -> DataFrame:
    """Add the sum of ``value`` over all rows of the same keys up to and including
    this one, in ``order`` (unique within the keys).

    Sums run within (keys, bucket); each bucket adds the totals of all earlier
    buckets, taken from one summary row per bucket. Leave ``bucket`` out only where the
    keys themselves keep every group small, as when a stretch of time is one of them.
    """
    if bucket is None:
        up_to_here = (Window.partitionBy(*keys).orderBy(*_cols(order))
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(name, F.sum(value).over(up_to_here))
    local = (Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys, _BUCKET)
    staged = (df.withColumn(_BUCKET, bucket)
              .withColumn("_local_sum", F.sum(value).over(local))
              .withColumn("_bucket_sum", F.sum(value).over(whole))
              .withColumn("_rank_in_bucket", F.row_number().over(
                  Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order)))))
    earlier = (Window.partitionBy(*keys).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (staged.where(F.col("_rank_in_bucket") == 1)
             .select(*keys, _BUCKET, F.sum("_bucket_sum").over(earlier).alias("_carry")))
    joined = staged.join(carry, [*keys, _BUCKET], "left")
    return (joined.withColumn(name, F.col("_local_sum") + F.coalesce(F.col("_carry"), F.lit(0)))
            .drop(_BUCKET, "_local_sum", "_bucket_sum", "_rank_in_bucket", "_carry"))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    columns: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: each column's value on the previous and the
    next row of the same keys, in one windowed pass.

    The same rules as ``with_previous`` apply. The first and last row of every
    bucket form the summaries that carry values across bucket boundaries.
    """
    carried = list(dict.fromkeys([*order, *columns]))
    local = Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
    staged = df.withColumn(_BUCKET, bucket)
    for name in carried:
        staged = (staged.withColumn(f"_lag_{name}", F.lag(name).over(local))
                  .withColumn(f"_lead_{name}", F.lead(name).over(local)))
    staged = (staged.withColumn("_first_in_bucket", F.col(f"_lag_{order[0]}").isNull())
              .withColumn("_last_in_bucket", F.col(f"_lead_{order[0]}").isNull()))

    row = F.struct(*_cols(carried))
    ordering = _order_key(order)
    per_key = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = (staged.where(F.col("_first_in_bucket") | F.col("_last_in_bucket"))
             .groupBy(*keys, _BUCKET)
             .agg(F.min_by(row, ordering).alias("_head"), F.max_by(row, ordering).alias("_tail"))
             .select(*keys, _BUCKET, F.lag("_tail").over(per_key).alias("_before"),
                     F.lead("_head").over(per_key).alias("_after")))

    joined = staged.join(carry, [*keys, _BUCKET], "left")
    for name in carried:
        joined = (joined
                  .withColumn(f"prev_{name}", F.when(F.col("_first_in_bucket"), F.col(f"_before.{name}"))
                              .otherwise(F.col(f"_lag_{name}")))
                  .withColumn(f"next_{name}", F.when(F.col("_last_in_bucket"), F.col(f"_after.{name}"))
                              .otherwise(F.col(f"_lead_{name}"))))
    drop = ([f"_lag_{n}" for n in carried] + [f"_lead_{n}" for n in carried]
            + ["_first_in_bucket", "_last_in_bucket", "_before", "_after", _BUCKET])
    drop += [f"{p}{n}" for n in carried if n not in columns for p in ("prev_", "next_")]
    return joined.drop(*drop)
