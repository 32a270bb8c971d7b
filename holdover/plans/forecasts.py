"""Load forecasting models. Each trains only on rows before a cutoff and returns predictions alongside actuals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.times import DAY, HOUR, to_epoch_micros, period_number
from holdover.operators.events import drop_null_ids, unite
from holdover.rules import CORE, KIND, LOOKUP
from holdover.storage import cached, materialise

_HOURS_PER_WEEK = 7 * 24
# Half-lives for the exponential decay of each hourly observation's weight.
_SEASONALITY_HALF_LIFE_WEEKS = 8
_LEVEL_HALF_LIFE_WEEKS = 1

_RETURN_FEATURES = ["activity", "earlier_activity", "idle", "overdue"]


def hourly_load(
    cores: DataFrame,
    lookups: DataFrame,
    cutoff: datetime,
    hours: int = 2 * _HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast hourly row counts per kind from ``cutoff``, which must be on an hour boundary.

    The forecast is the current level multiplied by hour-of-day and day-of-week seasonal factors.
    All three use exponentially weighted means over all earlier hours. Rows are first aggregated by
    kind and hour, so the model's cost scales with history length rather than traffic volume.
    """
    start = to_epoch_micros(cutoff) // HOUR
    counts = _count_by_hour(unite(cores, lookups), start, start + hours)
    hour, elements = F.col("hour"), F.col("elements")
    hour_of_day = F.pmod(hour, F.lit(24))
    day_of_week = F.pmod(F.floor(hour / 24), F.lit(7))

    def decay_weight(half_life_weeks: int) -> Column:
        return F.when(
            F.isnotnull("past"),
            F.pow(0.5, (start - hour) / (half_life_weeks * _HOURS_PER_WEEK)),
        )

    def ewma(half_life_weeks: int, *season: Column) -> Column:
        window = Window.partitionBy(KIND, *season)
        weight = decay_weight(half_life_weeks)
        return F.try_divide(
            F.sum(weight * F.col("usual")).over(window), F.sum(weight).over(window)
        )

    def seasonality(season: Column) -> Column:
        ratio = F.try_divide(
            ewma(_SEASONALITY_HALF_LIFE_WEEKS, season),
            ewma(_SEASONALITY_HALF_LIFE_WEEKS),
        )
        return F.coalesce(ratio, F.lit(1.0))

    first_active_hour = F.min(F.when(elements > 0, hour)).over(Window.partitionBy(KIND))
    history = counts.withColumn(
        "past", F.when(hour.between(first_active_hour, start - 1), elements)
    )
    # Clip outliers, such as a burst of redeliveries, to the typical range for that hour of the day.
    frequency = F.coalesce(
        (decay_weight(_SEASONALITY_HALF_LIFE_WEEKS) * 1e9).cast("long"), F.lit(0)
    )
    upper_bound = (
        2
        * F.percentile("past", 0.9, frequency).over(
            Window.partitionBy(KIND, hour_of_day)
        )
        + 1
    )
    clipped = history.withColumn(
        "usual",
        F.when(F.col("past") > upper_bound, upper_bound).otherwise(F.col("past")),
    )

    forecast = (
        F.coalesce(ewma(_LEVEL_HALF_LIFE_WEEKS), F.lit(0.0))
        * seasonality(hour_of_day)
        * seasonality(day_of_week)
    )
    return clipped.select(
        KIND,
        F.timestamp_micros(hour * HOUR).alias("hour_start"),
        elements.alias("actual_elements"),
        F.round(forecast, 4).alias("forecast_elements"),
    ).filter(F.unix_micros("hour_start") >= start * HOUR)


def return_probabilities(
    cores: DataFrame, lookups: DataFrame, cutoff: datetime, days: int = 30
) -> DataFrame:
    """Predict the probability that each id active in the ``days`` before ``cutoff`` returns in the ``days`` after.

    ``cutoff`` must be at midnight. A logistic regression is trained on the previous period, whose labels
    are known by the cutoff.
    """
    events = drop_null_ids(unite(cores, lookups))
    with cached(
        _build_return_examples(events, cutoff - timedelta(days=days), days)
    ) as training:
        p_return = _fit_return_model(training)
    examples = _build_return_examples(events, cutoff, days)
    return examples.select(
        "id", "recent_elements", "returned", p_return.alias("p_return")
    )


def _count_by_hour(events: DataFrame, start: int, end: int) -> DataFrame:
    """Count ``elements`` per kind and epoch hour, filling gaps with 0.

    The range runs from the first event or ``start``, whichever is earlier, to ``end`` (exclusive).
    """
    hours = events.groupBy(KIND, period_number("event_time", HOUR).alias("hour")).agg(
        F.count("*").alias("elements")
    )
    counts = materialise(hours.filter(F.col("hour") < end))
    (first_hour,) = counts.select(F.least(F.min("hour"), F.lit(start))).first()
    zero_counts = events.sparkSession.range(first_hour, end).select(
        F.explode(F.lit([CORE, LOOKUP])), "id", F.lit(0)
    )
    return (
        counts.union(zero_counts)
        .groupBy(KIND, "hour")
        .agg(F.sum("elements").alias("elements"))
    )


def _build_return_examples(events: DataFrame, cutoff: datetime, days: int) -> DataFrame:
    """Build the features and ``returned`` label for each recently active id.

    Features count active days rather than rows, which makes them robust to bursts and redeliveries.
    """
    day = F.col("day")
    is_recent = day.between(-days, -1)
    is_earlier = day < -days
    day_offsets = events.select(
        "id",
        (period_number("event_time", DAY) - to_epoch_micros(cutoff) // DAY).alias(
            "day"
        ),
    )
    active_days = (
        day_offsets.filter(day.between(-2 * days, days - 1))
        .groupBy("id", "day")
        .count()
    )
    idle_fraction = -F.max(F.when(is_recent, day)) / days
    examples = active_days.groupBy("id").agg(
        F.sum(F.when(is_recent, F.col("count"))).alias("recent_elements"),
        F.bool_or(day >= 0).alias("returned"),
        F.log1p(F.count_if(is_recent)).alias("activity"),
        F.log1p(F.count_if(is_earlier)).alias("earlier_activity"),
        idle_fraction.alias("idle"),
        # Inactivity is a stronger signal for an id that used to be frequently active.
        (idle_fraction * F.log1p(F.count_if(day < 0))).alias("overdue"),
    )
    return examples.filter(F.isnotnull("recent_elements"))


def _fit_return_model(training: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a Laplace-smoothed rate if all labels are equal."""
    n_examples, n_returned = training.agg(F.count("*"), F.count_if("returned")).first()
    if n_returned in (0, n_examples):
        return F.lit((n_returned + 1) / (n_examples + 2))
    labelled = training.withColumn("label", F.col("returned").cast("double"))
    assembled = VectorAssembler(
        inputCols=_RETURN_FEATURES, outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(family="binomial", regParam=5 / n_examples).fit(
        assembled
    )
    # Round to suppress floating-point noise caused by the order of distributed summation.
    terms = [
        round(float(weight), 4) * F.col(name)
        for name, weight in zip(_RETURN_FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))
