"""Predict session duration and the next program.

Both models train on sessions that ended before ``cutoff`` and predict for sessions triggered at or after it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.time import seconds_between, utc_hour_of_day
from hearthlog.operators.sessions import SESSION_KEY, session_events, aggregate_sessions
from hearthlog.operators.usage import SESSION_ORDER
from hearthlog.plans.joins import salted_join
from hearthlog.plans.timeline import previous
from hearthlog.session import materialize

# Weight of a program's fleet-wide median, in equivalent runs of that program on the appliance itself.
_FLEET_WEIGHT = 5

_HOURS_PER_DAYPART = 6
_DAYPARTS = 24 // _HOURS_PER_DAYPART


def _median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5, 1000)


def predict_session_duration(events: DataFrame, cutoff: Column) -> DataFrame:
    """Predict the duration in seconds of each session that has a program, as of the session's start.

    If the appliance has reported a remaining time by then, it is scaled by the program's median ratio of actual to
    reported duration. Otherwise the appliance's median for the program is blended with the fleet median. Medians are
    used because they minimise absolute error and are robust to aborted runs.
    """
    estimate = F.when(
        F.col("remaining_seconds") > 0, F.struct("ts", "event", "remaining_seconds")
    )
    sessions = aggregate_sessions(
        session_events(events, "remaining_seconds").filter("is_active"),
        F.min(estimate).alias("first"),
    )
    runs = materialize(
        sessions.filter("program IS NOT NULL").select(
            *SESSION_KEY,
            "program",
            "trigger_time",
            "end_time",
            seconds_between("start_time", "end_time").alias("actual_seconds"),
            F.expr(
                "IF(first.ts <= start_time, first.remaining_seconds, NULL) AS announced"
            ),
        )
    )
    train_runs = runs.filter(F.col("end_time") < cutoff)
    global_median = train_runs.agg(_median("actual_seconds")).scalar()
    program_stats = train_runs.groupBy("program").agg(
        _median("actual_seconds").alias("fleet"),
        _median(F.expr("actual_seconds / announced")).alias("stretch"),
    )
    appliance_stats = train_runs.groupBy("appliance_id", "program").agg(
        _median("actual_seconds").alias("own"), F.count("*").alias("n_own")
    )
    test_runs = salted_join(
        runs.filter(F.col("trigger_time") >= cutoff),
        program_stats,
        "program",
        "left",
        SESSION_KEY,
    )
    test_runs = salted_join(
        test_runs, appliance_stats, ["appliance_id", "program"], "left", ["session_id"]
    )
    blended_median = F.expr(
        f"(own * n_own + fleet * {_FLEET_WEIGHT}) / (n_own + {_FLEET_WEIGHT})"
    )
    prediction = F.coalesce(
        F.expr("announced * stretch"),
        blended_median,
        "fleet",
        global_median,
        F.lit(0.0),
    )
    return test_runs.select(
        *SESSION_KEY, "program", "actual_seconds", prediction.alias("predicted_seconds")
    )


def predict_next_program(sessions: DataFrame, cutoff: Column) -> DataFrame:
    """Predict the program of each session that has a previous program on the same appliance.

    The prediction is the appliance's most frequent program, with counts weighted by each program's fleet-wide
    likelihood of running at that time of day. It falls back to the previous program if the appliance has no training
    history, or if its consecutive repeats outnumber the runs of its most frequent program.
    """
    program_sessions = sessions.filter("program IS NOT NULL").select(
        *SESSION_KEY, "trigger_time", "end_time", "program"
    )
    daypart = (utc_hour_of_day("trigger_time") / _HOURS_PER_DAYPART).cast("int")
    with_previous = SESSION_ORDER.scan(
        materialize(program_sessions), previous_program=previous("program")
    )
    runs = materialize(with_previous.withColumn("daypart", daypart))
    train_runs = runs.filter(F.col("end_time") < cutoff)

    likelihood_exprs = ", ".join(
        f"(count_if(daypart = {i}) + 1) / (count(*) + {_DAYPARTS})"
        for i in range(_DAYPARTS)
    )
    daypart_likelihoods = train_runs.groupBy("program").agg(
        F.expr(f"array({likelihood_exprs}) AS timing")
    )
    appliance_window = Window.partitionBy("appliance_id")
    program_counts = (
        train_runs.groupBy("appliance_id", "program")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(program = previous_program) AS n_repeats"),
        )
        .withColumn(
            "repeats",
            F.sum("n_repeats").over(appliance_window)
            > F.max("n").over(appliance_window),
        )
        .filter("NOT repeats")
    )
    top_programs = (
        salted_join(
            program_counts, daypart_likelihoods, "program", spread_by=["appliance_id"]
        )
        .selectExpr("*", "posexplode(timing) AS (daypart, likelihood)")
        .groupBy("appliance_id", "daypart")
        .agg(F.expr("max(struct(n * likelihood, program)).program AS favourite"))
    )
    test_runs = runs.filter(
        (F.col("trigger_time") >= cutoff) & F.isnotnull("previous_program")
    )
    return salted_join(
        test_runs, top_programs, ["appliance_id", "daypart"], "left", ["session_id"]
    ).selectExpr(
        *SESSION_KEY,
        "previous_program",
        "program AS actual_program",
        "coalesce(favourite, previous_program) AS predicted_program",
    )
