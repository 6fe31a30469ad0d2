"""Learned views of the archive: alert likelihood, likely codes and forecasts.

Each model is trained on the earlier part of the archive's date range and
judged on the later part, so the reported scores are held-out scores.
Training runs on Spark: MLlib logistic regression for alert likelihood, and
distributed counting for the code classifier and the daily forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import message_date
from parkwatch.functions.locations import location_key
from parkwatch.functions.messages import is_alert
from parkwatch.operators.calendar import daily_by
from parkwatch.operators.joins import join_dimension
from parkwatch.operators.ranking import top_k_per_group

# Share of the date range used for training; later dates are scored.
TRAIN_SHARE = 0.8
HASHED_FEATURES = 1 << 16


def with_location_keys(rows: DataFrame) -> DataFrame:
    """Rows with ``location_key``, keyed once per distinct spelling.

    The spelling table is checkpointed, so the Python key function runs once
    even though the table is first counted and then joined.
    """
    spellings = rows.select("location").distinct().withColumn("location_key", location_key("location")).checkpoint()
    return join_dimension(rows, spellings, on="location")


def split_date(dated: DataFrame, share: float = TRAIN_SHARE) -> F.Column:
    """The date at the given share of the rows' date distribution (a scalar subquery)."""
    return dated.select(F.percentile_approx(F.unix_date("date"), share, 10_000)).scalar()


def report_features(messages: DataFrame) -> DataFrame:
    """Drone reports with a valid date and code: drone, location key, weekday, label."""
    rows = (messages.where(F.col("droneID").isNotNull() & F.col("location").isNotNull()
                           & F.col("violationCode").isNotNull())
            .withColumn("date", message_date()).where(F.col("date").isNotNull()))
    rows = with_location_keys(rows)
    return rows.select("droneID", "location_key", "date",
                       F.date_format("date", "E").alias("weekday"),
                       F.coalesce(is_alert(), F.lit(False)).cast("double").alias("label"))


def alert_likelihood(messages: DataFrame) -> DataFrame:
    """Score later drone reports with a model trained on earlier ones.

    Returns ``droneID, location_key, weekday, date, is_alert, probability``
    for every report on or after the split date.
    """
    # Materialised once in the checkpoint folder: the split, every training
    # pass and the scoring all reuse it, and a lost executor recomputes
    # nothing upstream.
    features = report_features(messages).checkpoint()
    cut = split_date(features)
    train = features.where(F.unix_date("date") < cut)
    test = features.where(F.unix_date("date") >= cut)
    hasher = FeatureHasher(inputCols=["droneID", "location_key", "weekday"], outputCol="features",
                           numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(maxIter=25)
    # Regularisation is chosen by held-out log loss, so weak features shrink
    # towards the overall alert rate instead of fitting noise.
    search = TrainValidationSplit(
        estimator=Pipeline(stages=[hasher, regression]),
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, [0.01, 0.1, 1.0]).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        trainRatio=0.8, seed=7, parallelism=3)
    scored = search.fit(train).bestModel.transform(test)
    return scored.select("droneID", "location_key", "weekday", "date",
                         (F.col("label") == 1.0).alias("is_alert"),
                         vector_to_array("probability")[1].alias("probability"))


# Prediction levels, finest first: a code per (location, weekday), a code per
# location, or one code for every report.
LEVEL_KEYS = {"pair": ["location_key", "weekday"], "location": ["location_key"], "overall": []}


def _classifier_rows(messages: DataFrame) -> DataFrame:
    rows = (messages.where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())
            .withColumn("date", message_date()).where(F.col("date").isNotNull()))
    rows = with_location_keys(rows)
    return rows.select("location_key", F.dayofweek("date").alias("weekday"), "violationCode", "date")


def _split(rows: DataFrame, share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    cut = split_date(rows, share)
    return rows.where(F.unix_date("date") < cut), rows.where(F.unix_date("date") >= cut)


def _level_model(train: DataFrame, level: str) -> DataFrame:
    """``<keys>, violationCode, support, confidence``: each key's most frequent code."""
    keys = LEVEL_KEYS[level]
    if not keys:
        counts = train.groupBy("violationCode").agg(F.count(F.lit(1)).alias("n"))
        best = counts.orderBy(F.col("n").desc(), F.col("violationCode")).limit(1)
        total = train.select(F.count(F.lit(1))).scalar()
        return best.select("violationCode", total.alias("support"), (F.col("n") / total).alias("confidence"))
    counts = train.groupBy(*keys, "violationCode").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("violationCode").asc()]
    best = top_k_per_group(counts, keys, order, 1, spread_by=["violationCode"]).drop("rank")
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("support"))
    return best.join(totals, keys).select(*keys, "violationCode", "support",
                                          (F.col("n") / F.col("support")).alias("confidence"))


def _with_level_predictions(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with one predicted-code column per level, ``_pair`` to ``_overall``."""
    out = rows
    for name, keys in LEVEL_KEYS.items():
        model = _level_model(train, name).select(*keys, F.col("violationCode").alias(f"_{name}"))
        out = out.join(model, keys, "left") if keys else out.withColumn(
            f"_{name}", model.select(f"_{name}").scalar())
    return out


def _prediction(level: str) -> F.Column:
    """The level's prediction, backing off to coarser levels where it has none."""
    names = list(LEVEL_KEYS)
    return F.coalesce(*[F.col(f"_{name}") for name in names[names.index(level):]])


def choose_level(train: DataFrame) -> str:
    """The level whose predictions score best on the last part of ``train``.

    Finer levels win only when they beat coarser ones on reports they did not
    see; ties go to the coarser level. All levels are scored in one pass.
    """
    fit, validation = _split(train)
    scored = _with_level_predictions(validation, fit)
    accuracy = scored.agg(*[F.avg((_prediction(level) == F.col("violationCode")).cast("double")).alias(level)
                            for level in LEVEL_KEYS]).first().asDict()
    return max(reversed(list(LEVEL_KEYS)), key=lambda level: accuracy[level] or 0.0)


def code_classifier(messages: DataFrame) -> DataFrame:
    """The most likely code per (location key, weekday), learned by counting.

    The level of detail is chosen on a validation window (see
    :func:`choose_level`), then applied to every (location key, weekday) seen
    in training. Returns ``location_key, weekday, violationCode, level,
    support, confidence``: the predicted code, the level it comes from, the
    training reports behind it and their share carrying that code.
    """
    rows = _classifier_rows(messages).checkpoint()
    train, _ = _split(rows)
    level = choose_level(train)
    keys = LEVEL_KEYS[level]
    pairs = train.select("location_key", "weekday").distinct()
    model = _level_model(train, level)
    if keys:
        joined = pairs.join(model, keys)
    else:
        joined = pairs.select("*", *[model.select(c).scalar().alias(c)
                                     for c in ("violationCode", "support", "confidence")])
    return joined.select("location_key", "weekday", "violationCode", F.lit(level).alias("level"),
                         "support", "confidence")


def predict_codes(messages: DataFrame) -> DataFrame:
    """Held-out predictions: ``location_key, weekday, violationCode, predicted``."""
    rows = _classifier_rows(messages).checkpoint()
    train, test = _split(rows)
    level = choose_level(train)
    predicted = _with_level_predictions(test, train).withColumn("predicted", _prediction(level))
    return predicted.select("location_key", "weekday", "violationCode", "predicted")


def daily_forecast(messages: DataFrame, horizon: int = 7, weeks: int = 8, as_of=None) -> DataFrame:
    """Next week's daily violations per code.

    A multiplicative seasonal model fitted on the ``weeks`` weeks up to
    ``as_of`` (by default the archive's last date): a code's mean daily count
    over the window, times the weekday's factor, its share of all codes'
    violations in the window times seven. Pooling the weekday profile over
    every code keeps it stable where one code has few reports. Codes without
    a report in the window are not forecast. Returns
    ``violationCode, date, forecast``.
    """
    daily = daily_by(messages, "violationCode").persist()
    try:
        last = as_of if as_of is not None else daily.agg(F.max("date")).first()[0]
        if last is None:
            return daily.select("violationCode", "date", F.col("violations").cast("double").alias("forecast")).limit(0)
        days_in_window = weeks * 7
        recent = daily.where((F.col("date") > F.date_sub(F.lit(last), days_in_window)) & (F.col("date") <= F.lit(last)))
        by_weekday = recent.groupBy(F.dayofweek("date").alias("weekday")).agg(F.sum("violations").alias("n"))
        factors = by_weekday.select("weekday", (F.col("n") * F.lit(7.0) / F.sum("n").over(Window.partitionBy()))
                                    .alias("factor")).collect()
    finally:
        daily.unpersist()
    factor = {row.weekday: row.factor for row in factors}
    future = [(last + dt.timedelta(days=i)) for i in range(1, horizon + 1)]
    level = recent.groupBy("violationCode").agg((F.sum("violations") / F.lit(float(days_in_window))).alias("level"))
    days = F.array(*[F.struct(F.lit(d).alias("date"),
                              F.lit(float(factor.get((d.isoweekday() % 7) + 1, 0.0))).alias("factor"))
                     for d in future])
    return (level.select("violationCode", "level", F.explode(days).alias("_d"))
            .select("violationCode", F.col("_d.date").alias("date"),
                    (F.col("level") * F.col("_d.factor")).alias("forecast")))
