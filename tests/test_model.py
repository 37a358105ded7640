"""The repurchase model's split by date, and its scores on a small separable table."""

from __future__ import annotations

from rebuy.plans import model


def test_no_training_label_reaches_into_the_held_out_year(spark):
    days = ["2019-12-01", "2020-01-01", "2020-02-01", "2020-12-01", "2021-01-01", "2021-12-01", "2022-01-01"]
    rows = [(i * 10 + k, i * 10 + k, day, float(k % 2), float(k % 2)) for i, day in enumerate(days) for k in range(10)]
    table = spark.createDataFrame(rows, "idx long, partyid long, day string, label double, signal double")
    table = table.selectExpr("idx", "partyid", "CAST(day AS DATE) AS date_predict", "label", "signal")
    scored = model.train_and_score(table, ["signal"]).collect()
    assert {str(r.date_predict): r.split for r in scored} == dict(
        zip(days, ["train", "train", "score", "score", "test", "test", "score"], strict=True))
    assert len(scored) == len(rows) and all(r.test_auc == 1.0 and r.prediction == r.label3 for r in scored)
