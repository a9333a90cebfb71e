"""Next-day forecasts of PM2.5.

Each example pairs one day's features with the next day's outcome. To avoid leakage, features use only data
up to the end of their day, and models are trained only on examples whose outcome precedes the split date.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from hazemark.defaults import PLAUSIBLE_RANGE, PM25_LIMIT
from hazemark.functions.numbers import deterministic_mean
from hazemark.functions.times import epoch_day, epoch_hour, is_weekend
from hazemark.reports import scope
from hazemark.session import materialize

# Length in days of the rolling mean used as a station's or locality's baseline.
HISTORY_DAYS = 28

# Readings from this UTC hour onwards indicate the end-of-day trend.
_EVENING_START_HOUR = 18


def _is_evening() -> Column:
    return pmod(epoch_hour(), lit(24)) >= _EVENING_START_HOUR


def _rolling_mean(value: Column | str, partition_col: str) -> Column:
    return avg(value).over(
        Window.partitionBy(partition_col)
        .orderBy("day")
        .rangeBetween(1 - HISTORY_DAYS, 0)
    )


def _build_examples(
    daily_df: DataFrame,
    partition_col: str,
    target_col: str,
    features: dict[str, Column],
) -> DataFrame:
    """Keep rows that have data for the next day, adding `forecast_date`, `outcome` and a `features` vector."""
    day_window = Window.partitionBy(partition_col).orderBy("day")
    features = features | {
        "weekend": is_weekend(col("day")),
        "weekend_next": is_weekend(col("day") + 1),
    }
    examples = (
        daily_df.withColumns(
            {
                name: coalesce(value.cast("double"), lit(0.0))
                for name, value in features.items()
            }
        )
        .withColumns(
            {
                "next_day": lead("day").over(day_window),
                "outcome": lead(target_col).over(day_window),
            }
        )
        .filter("next_day = day + 1")
        .withColumn("forecast_date", date_from_unix_date("next_day"))
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        materialize(examples, "cases")
    )


def _train_test_split(
    examples: DataFrame, split_date: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split the examples at `split_date` into a labelled training set and a test set."""
    is_train = col("forecast_date") < split_date
    return examples.filter(is_train).withColumn("label", label), examples.filter(
        ~is_train
    )


def forecast_next_day_means(
    facts: DataFrame, split_date: date, parameter: str = "pm25"
) -> DataFrame:
    """Forecast each station's daily mean from `split_date` onwards, alongside the actual and previous means.

    A single linear model for all stations predicts the next day's log-scale deviation from the
    station's baseline. With no training data, it falls back to the previous day's mean.
    """
    log_value = log1p("value")
    daily_df = (
        scope.filter_plausible(scope.filter_by_parameter(facts, parameter))
        .groupBy("station_sk", epoch_day().alias("day"))
        .agg(
            deterministic_mean().alias("previous_mean"),
            avg(log_value).alias("typical"),
            (avg(when(_is_evening(), log_value)) - avg(log_value)).alias("closing"),
        )
        .withColumn("usual_level", _rolling_mean(log1p("previous_mean"), "station_sk"))
    )
    features = {
        "mean_anomaly": log1p("previous_mean") - col("usual_level"),
        "typical_anomaly": col("typical") - _rolling_mean("typical", "station_sk"),
        "closing_anomaly": col("closing") - _rolling_mean("closing", "station_sk"),
    }
    examples = _build_examples(daily_df, "station_sk", "previous_mean", features)
    train_df, test_df = _train_test_split(
        examples, split_date, label=expr("log1p(outcome) - usual_level")
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", col("mean_anomaly"))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(train_df)
            .transform(test_df)
        )
    low, high = PLAUSIBLE_RANGE
    return predictions.selectExpr(
        "station_sk",
        "forecast_date",
        "previous_mean",
        "outcome as actual_mean",
        f"least(greatest(expm1(usual_level + prediction), {low}), {high}) as predicted_mean",
    )


def exceedance_risk(
    facts: DataFrame,
    stations: DataFrame,
    split_date: date,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Predict the probability of a reading above `limit` per locality and day, from `split_date` onwards.

    Fits a logistic regression on the current day's exceedance, peak and worst station, and their rolling
    baselines. With no training data, it falls back to the locality's recent exceedance rate.
    """
    daily_df = _aggregate_locality_days(
        scope.filter_by_parameter(facts, parameter), stations, limit
    )
    features = {
        "exceeded_today": col("exceeded"),
        "usual_share": _rolling_mean(col("exceeded").cast("int"), "locality_sk"),
        "peak_today": col("peak"),
        "usual_peak": _rolling_mean("peak", "locality_sk"),
        "worst_today": col("worst_station"),
        "usual_worst": _rolling_mean("worst_station", "locality_sk"),
        "chances": log("readings"),
        "closing_anomaly": col("closing") - _rolling_mean("closing", "locality_sk"),
    }
    examples = _build_examples(daily_df, "locality_sk", "exceeded", features)
    train_df, test_df = _train_test_split(
        examples, split_date, label=col("outcome").cast("double")
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", col("usual_share"))
    else:
        model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(
            train_df
        )
        predictions = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return predictions.selectExpr(
        "locality_sk", "forecast_date", "outcome as exceeded", "probability"
    )


def _aggregate_locality_days(
    readings: DataFrame, stations: DataFrame, limit: float
) -> DataFrame:
    # Error codes count as exceedances, but are clipped so that they do not dominate the level features.
    log_value = log1p(
        least(greatest(col("value").cast("double"), lit(0.0)), lit(4.0 * limit))
    )
    station_daily_df = readings.groupBy("station_sk", epoch_day().alias("day")).agg(
        count("*").alias("readings"),
        (F.max("value") > scope.stored_value(limit)).alias("exceeded"),
        F.max(log_value).alias("peak"),
        avg(log_value).alias("typical"),
        (avg(when(_is_evening(), log_value)) - avg(log_value)).alias("closing"),
    )
    return (
        scope.with_station(station_daily_df, stations, "locality_sk")
        .groupBy("locality_sk", "day")
        .agg(
            F.sum("readings").alias("readings"),
            bool_or("exceeded").alias("exceeded"),
            F.max("peak").alias("peak"),
            F.max("typical").alias("worst_station"),
            avg("closing").alias("closing"),
        )
    )
