"""A 12-month repurchase classifier over the monthly feature tables.

Features are the training table's numeric columns, the wide spend columns and
the shop headcount buckets, joined on the snapshot id (missing spend and
headcount are 0, and both are taken as logarithms), and how much and how lately the customer bought. Snapshots are split by date: one year is held out to measure
the model, and those whose 12-month labels end before that year train it. The
year between, whose labels look into the held-out one, and the latest snapshots,
whose labels are not complete yet, are only scored. Training is Spark ML
logistic regression, so it runs distributed over the snapshots.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.operators.relational import materialize

TEST_START = "2021-01-01"
TEST_END = "2022-01-01"
LABEL = "label3"
LABEL_MONTHS = 12
TRAINING_FEATURES = ["gap_day", "tier", "di_purchased", "loyalty", "item_price", "update_count",
                     "last_update_distance", "update_frequency", "has_serial"]
HEADCOUNT_FEATURES = ["tech_0", "tech_1", "tech_2", "tech_3"]


def feature_table(training: DataFrame, spend: DataFrame, headcount: DataFrame, activity: DataFrame,
                  activity_features: list[str]) -> tuple[DataFrame, list[str]]:
    """The snapshots with all features, and the features' names. ``activity`` holds ``activity_features`` by party and month."""
    spend_cols = [c for c in spend.columns if c not in ("idx", "partyid")]
    base = training.select("idx", "partyid", "date_predict", F.col(LABEL).cast("double").alias("label"),
                           *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in TRAINING_FEATURES])
    log = lambda c: F.log1p(F.greatest(F.col(f"`{c}`").cast("double"), F.lit(0.0))).alias(c)
    wide, heads = spend.select("idx", *map(log, spend_cols)), headcount.select("idx", *map(log, HEADCOUNT_FEATURES))
    more = [c for c in activity_features if c not in TRAINING_FEATURES]
    joined = (base.join(wide, ["idx"], "left").join(heads, ["idx"], "left")
              .join(activity.select("partyid", "date_predict", *more), ["partyid", "date_predict"], "left"))
    added = spend_cols + HEADCOUNT_FEATURES + more
    return joined.na.fill(0.0, subset=added), TRAINING_FEATURES + added


def split_by_date(day: Column, test_start: str, test_end: str) -> Column:
    """'train' if the label's months end by ``test_start``, 'test' in the held-out time, else 'score'."""
    start, end = (F.lit(d).cast("date") for d in (test_start, test_end))
    return (F.when(F.add_months(day, LABEL_MONTHS) <= start, "train")
             .when((day >= start) & (day < end), "test").otherwise("score"))


def train_and_score(features: DataFrame, columns: list[str], test_start: str = TEST_START,
                    test_end: str = TEST_END) -> DataFrame:
    """Fit on snapshots whose labels are known by ``test_start``; score all snapshots;
    report the held-out AUC of ``[test_start, test_end)`` on every row."""
    data = materialize(features.withColumn("split", split_by_date(F.col("date_predict"), test_start, test_end)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test) \
        if test.limit(1).count() else None
    return scored.select("idx", "partyid", "date_predict", "split", F.col("label").cast("int").alias(LABEL),
                         "score", F.col("prediction").cast("int").alias("prediction"),
                         F.lit(auc).cast("double").alias("test_auc"))
