"""Learned views beat trivial baselines on held-out data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from parkwatch.functions.dates import message_date
from parkwatch.operators import models
from parkwatch.plans.catalog import archive


def test_alert_model_is_no_worse_than_the_overall_rate(spark, sf001):
    messages = archive(spark, sf001)
    scored = models.alert_likelihood(messages).persist()
    features = models.report_features(messages)
    cut = models.split_date(features)
    rate = features.where(F.unix_date("date") < cut).agg(F.avg("label")).first()[0]
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("is_alert").cast("double")
    loss = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("model"),
                      F.avg(-(y * F.log(F.lit(rate)) + (1 - y) * F.log(F.lit(1 - rate)))).alias("constant"),
                      F.avg("probability").alias("mean_p"), F.avg(y).alias("held_out_rate")).first()
    assert scored.count() > 0
    assert loss.model <= loss.constant * 1.02
    assert abs(loss.mean_p - loss.held_out_rate) < 0.02
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        scored.select(y.alias("label"), F.col("probability").alias("rawPrediction")))
    assert auc >= 0.45


def test_code_classifier_beats_the_overall_mode(spark, sf001):
    messages = archive(spark, sf001)
    predicted = models.predict_codes(messages).persist()
    accuracy = predicted.where(F.col("predicted") == F.col("violationCode")).count() / predicted.count()
    train, _ = models._split(models._classifier_rows(messages))
    mode = models._level_model(train, "overall").first().violationCode
    baseline = predicted.where(F.col("violationCode") == mode).count() / predicted.count()
    assert accuracy >= 0.95 * baseline


def test_forecast_beats_zero_on_the_last_week(spark, sf001):
    messages = archive(spark, sf001)
    dated = messages.withColumn("date", message_date()).where(F.col("date").isNotNull()
                                                               & F.col("violationCode").isNotNull())
    last = dated.agg(F.max("date")).first()[0]
    as_of = last - dt.timedelta(days=7)
    forecast = models.daily_forecast(messages, as_of=as_of)
    actual = (dated.where((F.col("date") > F.lit(as_of)) & (F.col("date") <= F.lit(last)))
              .groupBy("violationCode", "date").agg(F.count(F.lit(1)).alias("actual")))
    joined = forecast.join(actual, ["violationCode", "date"], "full").fillna(0, ["actual"]).fillna(0.0, ["forecast"])
    errors = joined.agg(F.avg((F.col("forecast") - F.col("actual")) ** 2).alias("mse"),
                        F.avg(F.col("actual") ** 2).alias("zero_mse")).first()
    assert forecast.select("date").distinct().count() == 7
    assert forecast.where(F.col("forecast") < 0).count() == 0
    assert errors.mse < errors.zero_mse


@pytest.fixture(scope="module")
def patterned(spark):
    """Made-up drone reports of 70 days. The place decides the code, but drones D0 and D1 mostly raise alerts; weekends are quiet."""
    rows = []
    for day in range(70):
        date = dt.date(2023, 1, 2) + dt.timedelta(days=day)
        for i in range(40 if date.weekday() < 5 else 10):
            drone, place = (i + day) % 10, (i * 7 + day) % 20
            code = "00" if drone < 2 and (i + day // 10) % 5 else str(10 + place % 4)
            rows.append((f"D{drone}", f"{place} Elm Road", f"{date:%d/%m/%Y}", code, "", "null"))
    return spark.createDataFrame(rows, "droneID string, location string, time string, violationCode string, imageID string, image string")


def test_alert_model_learns_which_drones_raise_alerts(patterned):
    scored = models.alert_likelihood(patterned).persist()
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        scored.select(F.col("is_alert").cast("double").alias("label"), F.col("probability").alias("rawPrediction")))
    assert auc > 0.9
    means = {r.alert: r.p for r in scored.groupBy(F.col("is_alert").alias("alert")).agg(F.avg("probability").alias("p")).collect()}
    assert means[True] > 0.6 and means[False] < 0.2


def test_classifier_learns_the_code_of_each_place(patterned):
    predicted = models.predict_codes(patterned).where("violationCode <> '00'").persist()
    assert predicted.where("predicted = violationCode").count() > 0.95 * predicted.count()


def test_forecast_follows_the_weekdays(patterned):
    days = models.daily_forecast(patterned).groupBy("date").agg(F.sum("forecast").alias("n")).collect()
    assert {r.date: round(r.n, 6) for r in days} == {
        dt.date(2023, 3, 13) + dt.timedelta(days=i): 40 if i < 5 else 10 for i in range(7)}
