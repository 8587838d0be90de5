"""Distinct IDs of any period from small daily summaries.

A summary is a theta sketch of the IDs with a line on one day. Summaries can be united, intersected and
subtracted, so questions about any days are answered without the feed's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Logarithm of the hashes a sketch holds at most; 16,384 give a standard error below 1 %.
SKETCH_SIZE = 14


def daily_summaries(lines: DataFrame, key: str) -> DataFrame:
    """Per day of dated ``lines`` with an ID: date, n_lines and ids, the sketch of their different IDs."""
    return lines.where(F.col("date").isNotNull() & F.col(key).isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.theta_sketch_agg(key, SKETCH_SIZE).alias("ids")
    )


def in_period(summaries: DataFrame, period: Column, *by: str) -> DataFrame:
    """The summaries of all days with the same ``period`` (and ``by``) as one."""
    return summaries.groupBy(*by, period.alias("period")).agg(
        F.sum("n_lines").alias("n_lines"), F.theta_union_agg("ids", SKETCH_SIZE).alias("ids")
    )


def estimate(ids: Column) -> Column:
    """The estimated number of IDs in a sketch, 0 for none."""
    return F.coalesce(F.theta_sketch_estimate(ids), F.lit(0)).cast("double")
