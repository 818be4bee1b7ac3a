"""The result of evaluating a model on held-out data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class EvaluationResult:
    """Held-out predictions with model and naive baseline errors. The errors are `None` if there are no rows."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None
