"""Anomaly scores for meter faults: measurements that are inconsistent with the rest of the trip."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log1p, struct, when

from cabcompass.functions.missing import is_finite
from cabcompass.models.regression import MAD_TO_DEVIATION, fit_linear, typical_size
from cabcompass.scratch import stage
from cabcompass.session import run_concurrently

# A trip is anomalous when a residual exceeds this many robust standard deviations.
ANOMALY_THRESHOLD = 6.0

_MEASUREMENT_COLUMNS = (
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "extras",
    "trip_total",
)


@dataclass(frozen=True)
class Relation:
    """A linear relation between a measurement and its predictors. Residuals below `resolution` are never flagged."""

    name: str
    reading: str
    follows_from: tuple[str, ...]
    resolution: float


RELATIONS = (
    Relation("fare", "fare", ("trip_miles", "trip_seconds"), resolution=0.25),
    Relation("duration", "log_seconds", ("log_miles",), resolution=0.05),
    Relation("total", "trip_total", ("sum_of_parts",), resolution=0.01),
)


def _fit_relation(rows: DataFrame, relation: Relation) -> PipelineModel:
    """Fit a relation, downweighting high-leverage rows so one extreme input (e.g. a day-long trip) cannot dominate."""
    scales = rows.agg(
        *(typical_size(col(name)) for name in relation.follows_from)
    ).first()
    leverage = sum(
        (
            F.pow(col(name) / scale, 2)
            for name, scale in zip(relation.follows_from, scales)
        ),
        lit(1.0),
    )
    return fit_linear(rows, relation.reading, relation.follows_from, trust=1 / leverage)


def _residual(relation: Relation, model: PipelineModel) -> Column:
    linear_model = model.stages[-1]
    terms = (
        col(name) * float(slope)
        for name, slope in zip(relation.follows_from, linear_model.coefficients)
    )
    return F.abs(col(relation.reading) - sum(terms, lit(linear_model.intercept)))


def score_trips(trips: DataFrame) -> DataFrame:
    """Return each trip's measurements, per-relation scores, maximum `score` and, if anomalous, `suspect` relation.

    Each relation is fitted with a robust loss on all trips with finite measurements. A score is
    the absolute residual in robust standard deviations. That scale is estimated from the median
    so that outliers cannot inflate it.
    """
    derived_columns = {
        "log_seconds": log1p(greatest("trip_seconds", lit(0.0))),
        "log_miles": log1p(greatest("trip_miles", lit(0.0))),
        "sum_of_parts": col("fare") + col("tips") + col("extras"),
    }
    measurements = stage(
        trips.select("unique_key", *_MEASUREMENT_COLUMNS), "readings"
    ).withColumns(derived_columns)
    valid_df = measurements.filter(
        least(*(is_finite(col(name)) for name in _MEASUREMENT_COLUMNS))
    )

    if valid_df.isEmpty():
        scores = {relation.name: lit(0.0) for relation in RELATIONS}
    else:
        fit_tasks = [
            partial(_fit_relation, valid_df, relation) for relation in RELATIONS
        ]
        residuals = [
            _residual(*fitted)
            for fitted in zip(
                RELATIONS, run_concurrently(trips.sparkSession, *fit_tasks)
            )
        ]
        median_residuals = measurements.agg(*map(typical_size, residuals)).first()
        scores = {
            relation.name: residual / max(mad * MAD_TO_DEVIATION, relation.resolution)
            for relation, residual, mad in zip(RELATIONS, residuals, median_residuals)
        }

    labelled_scores = [
        struct(score.alias("score"), lit(name).alias("relation"))
        for name, score in scores.items()
    ]
    highest = greatest(*labelled_scores)
    is_anomaly = highest.score > ANOMALY_THRESHOLD
    return measurements.select(
        "unique_key",
        *_MEASUREMENT_COLUMNS,
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        highest.score.alias("score"),
        is_anomaly.alias("is_unusual"),
        when(is_anomaly, highest.relation).alias("suspect"),
    )
