"""Trip duration and trip total models, evaluated with a time-based train/test split.

Both fit the logarithm of their target. This makes effects such as rush hour and distance multiplicative,
and the prediction approximates the median, which minimises absolute error. Training uses every trip
with a positive target; the robust loss limits the influence of meter faults.
"""

import logging
from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    floor,
    hour,
    lit,
    log1p,
    nanvl,
    percentile_approx,
    weekday,
    when,
)

from cabcompass.functions.geo import great_circle_km
from cabcompass.functions.missing import is_finite
from cabcompass.functions.times import time_literal
from cabcompass.models.evaluated import EvaluationResult
from cabcompass.models.regression import fit_linear, with_prediction
from cabcompass.schemas import (
    DROPOFF_COORDINATE_COLUMNS,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
)
from cabcompass.scratch import stage

log = logging.getLogger(__name__)


def _hour_of_week() -> Column:
    """Encode the hour of day as 0-23 on weekdays and 24-47 on weekends."""
    return hour(START_TIME_COLUMN) + when(
        weekday(START_TIME_COLUMN) >= 5, 24
    ).otherwise(0)


class TripModel(ABC):
    """Specification of a model's target, allowed input features and evaluation metric."""

    target: str
    output: str

    def numbers(self) -> dict[str, Column]:
        return {}

    @abstractmethod
    def categories(self) -> dict[str, Column]: ...

    @abstractmethod
    def error(self, absolute_errors: Column) -> Column:
        """Aggregate absolute errors into the model's evaluation metric."""


class TripDurationModel(TripModel):
    """Predict trip duration from the pickup-to-dropoff distance and the hour of the week."""

    target, output = "trip_seconds", "predicted_seconds"

    # Each distance bucket gets its own offset, so extreme distances from bad coordinates do not bias the shared slope.
    BANDS_PER_E_FOLD = 4

    def numbers(self) -> dict[str, Column]:
        return {"log_km": self._log_km()}

    def categories(self) -> dict[str, Column]:
        return {
            "distance_band": floor(self._log_km() * self.BANDS_PER_E_FOLD),
            "hour_of_week": _hour_of_week(),
        }

    def error(self, absolute_errors: Column) -> Column:
        return percentile_approx(absolute_errors, 0.5)

    @staticmethod
    def _log_km() -> Column:
        return nanvl(
            log1p(
                great_circle_km(
                    *map(col, PICKUP_COORDINATE_COLUMNS + DROPOFF_COORDINATE_COLUMNS)
                )
            ),
            lit(0.0),
        )


class TripTotalModel(TripModel):
    """Predict the trip total from the pickup zone, a coarse pickup grid cell and the hour of the week."""

    target, output = "trip_total", "predicted_total"

    # The grid cell is a fallback for zones that are unnamed or unseen in training.
    DISTRICTS_PER_DEGREE = 16

    def categories(self) -> dict[str, Column]:
        grid_cell = concat_ws(
            ",",
            *(
                floor(col(axis) * self.DISTRICTS_PER_DEGREE)
                for axis in PICKUP_COORDINATE_COLUMNS
            )
        )
        return {
            "zone": col("name"),
            "district": grid_cell,
            "hour_of_week": _hour_of_week(),
        }

    def error(self, absolute_errors: Column) -> Column:
        return avg(absolute_errors)


def _predict(spec: TripModel, model_path: str, features_df: DataFrame) -> DataFrame:
    predictions = with_prediction(
        PipelineModel.load(model_path), features_df, spec.output
    )
    return predictions.withColumn(spec.output, exp(spec.output))


def predict(spec: TripModel, model_path: str, trips: DataFrame) -> DataFrame:
    """Load a saved model and add its prediction column to `trips`."""
    features = {**spec.numbers(), **spec.categories()}
    return _predict(spec, model_path, trips.withColumns(features)).drop(*features)


def train_and_test(
    spec: TripModel, trips: DataFrame, train_before: datetime, model_path: str
) -> EvaluationResult:
    """Train on trips that start before `train_before`, save the model, and evaluate the saved copy on the rest.

    `model_path` must not already exist. The baseline always predicts the training median. If no
    training trip is valid, no model is saved and predictions fall back to the baseline, which is
    0 when the training set is empty.
    """
    target = col(spec.target)
    numeric_features = spec.numbers()
    categorical_features = spec.categories()
    columns = {
        **numeric_features,
        **categorical_features,
        "earlier": col(START_TIME_COLUMN) < time_literal(train_before),
    }
    features_df = stage(
        trips.withColumns(columns).select("unique_key", target, *columns), "features"
    )
    train_df = features_df.filter("earlier")
    test_df = features_df.filter(~col("earlier"))

    log_target = col("log_target")
    train_df = train_df.withColumn("log_target", when(is_finite(target), F.log(target)))
    median, valid_count = train_df.agg(
        percentile_approx(target, 0.5), count(log_target)
    ).first()
    if valid_count:
        valid_train_df = train_df.filter(log_target.isNotNull())
        # The penalty has the weight of a few trips, so it only noticeably shrinks rare categories.
        model = fit_linear(
            valid_train_df,
            "log_target",
            numeric_features,
            categorical_features,
            penalty=5 / valid_count,
        )
        model.save(model_path)
        scored_df = _predict(spec, model_path, test_df)
    else:
        scored_df = test_df.withColumn(spec.output, lit(max(median or 0.0, 0.0)))

    predictions = scored_df.select("unique_key", target, spec.output)
    estimates = col(spec.output), lit(median or 0.0)
    errors = predictions.agg(
        *(spec.error(F.abs(target - estimate)) for estimate in estimates)
    ).first()
    log.info(
        "error in %s on held-out trips: model %s, baseline %s", spec.target, *errors
    )
    return EvaluationResult(predictions, *errors)
