"""Classify appliances by type from the events they report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.operators.items import explode_items, filter_appliance_events
from hearthlog.plans.joins import salted_join
from hearthlog.session import materialize

# Additive smoothing pseudocount, so that a single unseen feature does not give a type zero probability.
_SMOOTHING = 0.1


def classify_appliance_type(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``listed_type``, ``predicted_type`` and ``confidence`` for each appliance that has events.

    The model is naive Bayes, with reported item keys and program families as features. Because it is count-based,
    each labelled appliance is scored with its own counts subtracted, which gives leave-one-out validation at no
    extra cost. The prediction is null only if the registry lists no other appliance.
    """
    labels = filter_appliance_events(registry).select(
        "appliance_id", F.col("appliance_type").alias("listed_type")
    )
    program_family = F.when(
        F.col("item_key").isin(v.ACTIVE_PROGRAM, v.SELECTED_PROGRAM),
        F.substring_index("item_value", ".", 2),
    )
    raw_features = explode_items(
        filter_appliance_events(events), keep_empty=True
    ).select(
        "appliance_id", F.coalesce(program_family, "item_key", "event").alias("trait")
    )
    features = materialize(raw_features.distinct().join(labels, "appliance_id", "full"))

    labelled = features.filter("listed_type IS NOT NULL")
    class_counts = (
        labelled.groupBy(F.col("listed_type").alias("type"))
        .agg(
            F.count_distinct("appliance_id").alias("n_members"),
            F.count("trait").alias("n_shown"),
        )
        .agg(F.collect_list(F.struct("type", "n_members", "n_shown")))
    )
    feature_counts = (
        labelled.groupBy("trait", "listed_type")
        .count()
        .groupBy("trait")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("listed_type", "count"))).alias(
                "shown_by"
            )
        )
    )
    likelihood_terms = (
        salted_join(
            features.filter("trait IS NOT NULL"),
            feature_counts,
            "trait",
            "left",
            ["appliance_id"],
        )
        .withColumn("types", class_counts.scalar())
        .selectExpr("*", "inline(types)")
        .selectExpr("*", "int(type <=> listed_type) AS own")
        .filter("n_members > own")
        .groupBy("appliance_id", "type", "n_members", "n_shown", "own")
        .agg(
            F.count("*").alias("n"),
            F.expr(
                f"sum(ln(coalesce(shown_by[type], 0) - own + {_SMOOTHING})) AS support"
            ),
        )
        .withColumn("n_traits", features.agg(F.count_distinct("trait")).scalar())
    )
    # Features are highly correlated, so divide the log score by sqrt(n) to keep the confidence from saturating at 1.
    score_expr = f"(ln(n_members - own) + support - n * ln(n_shown - own * n + {_SMOOTHING} * n_traits)) / sqrt(n)"
    predictions = (
        likelihood_terms.withColumn("score", F.expr(score_expr))
        .withColumn(
            "odds",
            F.exp(
                F.col("score") - F.max("score").over(Window.partitionBy("appliance_id"))
            ),
        )
        .groupBy("appliance_id")
        .agg(
            F.expr("max(struct(score, type)).type AS predicted_type"),
            F.expr("1 / sum(odds) AS confidence"),
        )
    )
    appliances_with_events = (
        features.filter("trait IS NOT NULL")
        .select("appliance_id", "listed_type")
        .distinct()
    )
    return appliances_with_events.join(predictions, "appliance_id", "left")
