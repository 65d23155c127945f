"""Days on which a product's level of sales changed for good.

Spark adds up the units of each product and day; one product's days are then a
short series, whose cheapest cutting into level stretches is found exactly.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.operators.star import completed_sales
from omnisales.session import checkpoint

SHORTEST_STRETCH = 56
BREAK_COST = 3.0
BREAKS_SCHEMA = "product_id string, break_day date, level_before double, level_after double"


def level_breaks(units: np.ndarray, shortest: int = SHORTEST_STRETCH, break_cost: float = BREAK_COST) -> list[int]:
    """Where the cheapest cutting of a series into stretches of at least ``shortest`` begins new stretches.

    It costs the squared distances from each stretch's mean, and for every break
    ``break_cost * ln(length) * variance``. Of equally cheap cuttings the one with
    the fewest breaks counts, then the earliest. From the last day backwards, each
    day takes the best first stretch, given the best cutting of the days after it.
    """
    n = len(units)
    if n < 2 * shortest or units.min() == units.max():
        return []
    sums = np.concatenate([[0.0], np.cumsum(units, dtype=float)])
    length = np.arange(n + 1.0)
    price = break_cost * math.log(n) * float(np.var(units))
    same = 1e-14 * float(np.dot(units, units))  # sums this close differ by rounding alone
    # For the days from i on: what the best cutting saves of the squares, its stretches, and where its second one begins.
    saved = np.full(n + 1, -np.inf)
    saved[n] = 0.0
    stretches, second = np.zeros(n + 1, int), np.full(n + 1, n)
    for i in (*range(n - shortest, shortest - 1, -1), 0):
        first = i + shortest
        total = (sums[first:] - sums[i]) ** 2 / length[shortest : n + 1 - i] + saved[first:]
        best = total.max()
        equal = first + np.flatnonzero(total >= best - same)
        second[i] = equal[np.argmin(stretches[equal])]
        saved[i], stretches[i] = best - price, stretches[second[i]] + 1
    found = [int(second[0])]
    while found[-1] < n:
        found.append(int(second[found[-1]]))
    return found[:-1]


def demand_breaks_by_product(fact: DataFrame, shortest: int = SHORTEST_STRETCH, break_cost: float = BREAK_COST) -> DataFrame:
    """Per product and lasting change: its first day, and the mean daily units before and after.

    The period runs from the first to the last completed sale of any product;
    days without sales count as zero. Products without a change are absent.
    """
    sales = completed_sales(fact).where(F.col("sale_date").isNotNull())
    daily = checkpoint(sales.groupBy("product_id", "sale_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    first, last = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    if first is None:
        return daily.sparkSession.createDataFrame([], BREAKS_SCHEMA)
    days = (last - first).days + 1

    def breaks_of(sold: pd.DataFrame) -> pd.DataFrame:
        units = np.zeros(days)
        units[[(d - first).days for d in sold["sale_date"]]] = sold["units"]
        starts = [0, *level_breaks(units, shortest, break_cost), days]
        levels = [float(units[a:b].mean()) for a, b in zip(starts, starts[1:])]
        rows = [(sold["product_id"].iloc[0], first + _dt.timedelta(days=s), before, after)
                for s, before, after in zip(starts[1:], levels, levels[1:])]
        return pd.DataFrame(rows, columns=["product_id", "break_day", "level_before", "level_after"])

    # The rows are few but the search takes time: a fixed number keeps adaptive execution from merging the tasks.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(tasks, "product_id").groupBy("product_id").applyInPandas(breaks_of, BREAKS_SCHEMA)
