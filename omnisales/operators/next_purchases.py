"""How likely each customer is to buy in the coming month, learned from the months before."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.operators.journeys import purchases
from omnisales.session import checkpoint

MONTHS_LEARNED = 12
FEATURES = ["_since_last", "_known_for", "_days", "_days_90", "_days_30", "_rate"]


def customer_months(bought_on: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Per customer and first day of a month: what was known that day, and whether a purchase followed within the month.

    ``bought_on`` has one row per customer and day with purchases. Customers
    without an earlier purchase are not known yet.
    """
    day, month = F.col("sale_date"), F.col("month")
    known = day < month
    recent = lambda days: F.count_if(known & (day >= F.date_sub(month, days)))
    seen = bought_on.withColumn("month", F.explode(F.array(*map(F.lit, months)))).groupBy("customer_id", "month").agg(
        F.max(F.when(known, day)).alias("_last"), F.min(F.when(known, day)).alias("_first"),
        F.count_if(known).alias("_n"), recent(90).alias("_n90"), recent(30).alias("_n30"),
        F.max((~known & (day < F.add_months(month, 1))).cast("int")).alias("bought"),
    ).where("_n > 0")
    age = F.datediff("month", "_first")
    return seen.select(
        "customer_id", "month", "bought", F.log1p(F.datediff("month", "_last")).alias("_since_last"), F.log1p(age).alias("_known_for"),
        F.log1p("_n").alias("_days"), F.log1p("_n90").alias("_days_90"), F.log1p("_n30").alias("_days_30"),
        (F.col("_n") / (age + 30)).alias("_rate"),
    )


def next_month_buyers(fact: DataFrame, month: _dt.date, months_learned: int = MONTHS_LEARNED) -> tuple[DataFrame, float | None]:
    """The chance that each known customer buys in the month that begins on ``month``, and the area under the ROC curve.

    The model sees the months before ``month`` alone, each with what was known on
    its first day. Where these hold no buyers or nobody else, everyone gets their
    mean. The area is null unless some customers bought and others didn't.
    """
    bought_on = checkpoint(purchases(fact).select("customer_id", "sale_date").distinct())
    number = month.year * 12 + month.month - 1
    earlier = [_dt.date((number - i) // 12, (number - i) % 12 + 1, 1) for i in range(1, months_learned + 1)]
    past = checkpoint(customer_months(bought_on.where(F.col("sale_date") < F.lit(month)), earlier))
    now = checkpoint(customer_months(bought_on, [month]))
    mean, least, most = past.agg(F.mean("bought"), F.min("bought"), F.max("bought")).first()
    if least == most:
        return now.select("customer_id", "bought", F.lit(float(mean or 0)).alias("buy_probability")), None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="bought", regParam=0.001),
    ]).fit(past)
    scored = checkpoint(model.transform(now).select("customer_id", "bought", vector_to_array("probability")[1].alias("buy_probability")))
    outcomes = scored.select("bought").distinct().count()
    area = BinaryClassificationEvaluator(labelCol="bought", rawPredictionCol="buy_probability", numBins=0)
    return scored, area.evaluate(scored) if outcomes == 2 else None
