"""Predict which appliances are likely to raise a fault in the coming week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.time import WEEK, micros_between
from hearthlog.operators.alerts import alert_intervals, faults
from hearthlog.operators.items import filter_appliance_events
from hearthlog.session import materialize

_FEATURES = ("fault_rate", "recent_faults", "recent_events")

# Weight of the prior, as an equivalent number of training examples.
_PRIOR_WEIGHT = 10


def predict_alert_risk(events: DataFrame, cutoff: Column) -> DataFrame:
    """For each appliance seen before ``cutoff``, return the ``risk`` of a fault after it and the actual outcome.

    A logistic regression is trained on features and labels from one week earlier, so no data after the cutoff leaks in.
    A weak prior, that faults continue at each appliance's historical rate, lets the same model handle a single
    household or training data with only one class.
    """
    examples = materialize(
        _build_labeled_features(filter_appliance_events(events), cutoff)
    )
    risk = _fit_risk_model(examples)
    return examples.filter("asked_in = 0").select(
        "appliance_id", "n_past_alerts", "alerted", risk.alias("risk")
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return the probability of ``alerted`` as an expression over the feature columns."""
    if not (n_examples := examples.count()):
        return F.lit(0.5)
    features = [F.log1p(name) for name in _FEATURES]
    outcomes = examples.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    prior_prob = F.abs(F.col("label") - F.exp(-F.col("fault_rate")))
    observed_weight = F.expr("double(asked_in = -1 AND label = double(alerted))")
    weight = (observed_weight + prior_prob * _PRIOR_WEIGHT / n_examples).alias("weight")
    training = outcomes.select(
        array_to_vector(F.array(*features)).alias("features"), "label", weight
    )
    model = LogisticRegression(
        regParam=0.01, maxIter=15, tol=1e-3, weightCol="weight"
    ).fit(training)
    log_odds = sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_labeled_features(events: DataFrame, cutoff: Column) -> DataFrame:
    """Build each appliance's features and label as of the cutoff (``asked_in`` = 0) and one week earlier (-1)."""

    def week_offset(ts: str) -> Column:
        return F.least(F.floor(micros_between(cutoff, ts) / WEEK), F.lit(0)).alias(
            "week"
        )

    event_weeks = events.select(
        "appliance_id", week_offset("ts"), F.lit(False).alias("is_fault")
    )
    fault_weeks = faults(alert_intervals(events)).select(
        "appliance_id", week_offset("start_time"), F.lit(True).alias("is_fault")
    )
    return (
        event_weeks.unionByName(fault_weeks)
        .groupBy("appliance_id", "week")
        .agg(
            F.count_if("is_fault").alias("n_faults"),
            F.count_if(~F.col("is_fault")).alias("n_events"),
        )
        .selectExpr("*", "explode(array(-1, 0)) AS asked_in")
        .groupBy("appliance_id", "asked_in")
        .agg(
            F.expr("asked_in - min(week) AS weeks_known"),
            F.expr("sum(IF(week < asked_in, n_faults, 0)) AS n_past_alerts"),
            F.expr("sum(IF(week = asked_in - 1, n_faults, 0)) AS recent_faults"),
            F.expr("sum(IF(week = asked_in - 1, n_events, 0)) AS recent_events"),
            F.expr("bool_or(week = asked_in AND n_faults > 0) AS alerted"),
        )
        .filter("weeks_known > 0")
        .withColumn("fault_rate", F.expr("(n_past_alerts + 0.5d) / (weeks_known + 1)"))
    )
