"""Customers shared by months and channels, from small summaries of each.

A theta sketch keeps a fixed-size sample of the distinct customers of a channel
and month. Sketches can be intersected and subtracted, so any two months can be
compared later without reading the sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.operators.journeys import purchases

# 2^14 sampled customers, at most 128 KB: estimates are off by under 1% of both sets together, as a standard error.
SAMPLE_BITS = 14


def customer_summaries(fact: DataFrame, sample_bits: int = SAMPLE_BITS) -> DataFrame:
    """One sketch of the distinct customers per channel and month with purchases."""
    month = F.trunc("sale_date", "month").alias("month")
    # Sketches skip empty text; the sign in front makes an empty id count.
    customer = F.concat(F.lit("="), "customer_id")
    return purchases(fact).groupBy("channel_id", month).agg(F.theta_sketch_agg(customer, sample_bits).alias("customers"))


def shared_customers(summaries: DataFrame) -> DataFrame:
    """For each two summaries: about how many customers are in both, only in the first and only in the second.

    The first is the earlier month, or in one month the channel that sorts first.
    There is one summary per channel and month, so their pairs follow the calendar, not the sales.
    """
    a, b = (summaries.toDF(f"channel_{side}", f"month_{side}", f"_{side}") for side in "ab")
    in_order = F.struct("month_a", "channel_a") < F.struct("month_b", "channel_b")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, in_order).select(
        "channel_a", "month_a", "channel_b", "month_b",
        size(F.theta_intersection("_a", "_b")).alias("shared"),
        size(F.theta_difference("_a", "_b")).alias("only_a"),
        size(F.theta_difference("_b", "_a")).alias("only_b"),
    )
