"""Ridge regression on numeric and categorical columns, with a loss that is robust to outliers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, greatest, lit, median, rint, sinh

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_DEVIATION = 1.4826
# The Cauchy loss halves a row's weight at this many standard deviations, giving 95% efficiency on normal errors.
_CAUCHY_WIDTH = 2.385
_FINEST_STEP, _GRADES_PER_E_FOLD = 0.01, 50


def typical_size(value: Column) -> Column:
    """Aggregate to the median absolute value, using log-scale buckets to keep it cheap and deterministic."""
    bucket = rint(asinh(F.abs(value) / _FINEST_STEP) * _GRADES_PER_E_FOLD)
    return greatest(sinh(median(bucket) / _GRADES_PER_E_FOLD), lit(1.0)) * _FINEST_STEP


def _build_feature_pipeline(
    numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> Pipeline:
    """Build a feature pipeline that one-hot encodes categorical columns; null and unseen values share an extra index."""
    index_columns, encoded_columns = (
        [f"_{prefix}_{name}" for name in categorical_columns]
        for prefix in ("index", "slots")
    )
    indexer = StringIndexer(
        inputCols=list(categorical_columns),
        outputCols=index_columns,
        handleInvalid="keep",
    )
    one_hot = OneHotEncoder(
        inputCols=index_columns, outputCols=encoded_columns, dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, *encoded_columns], outputCol="_features"
    )
    return Pipeline(
        stages=[indexer, one_hot, assembler] if categorical_columns else [assembler]
    )


def fit_linear(
    df: DataFrame,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    penalty: float = 1e-9,
    trust: Column | None = None,
    reweight_iterations: int = 3,
) -> PipelineModel:
    """Fit `label` on all rows and return a model that adds a `prediction` column. `df` must not be empty.

    Minimises the Cauchy loss by iteratively reweighted least squares (IRLS): rows with larger
    residuals get less weight in the next iteration. `trust` sets each row's base sample weight.
    """
    df = df.select(
        label,
        *numeric_columns,
        *categorical_columns,
        (lit(1.0) if trust is None else trust).alias("_trust"),
    )
    encoder = _build_feature_pipeline(numeric_columns, categorical_columns).fit(df)
    encoded = encoder.transform(df)
    regression = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        weightCol="_weight",
        regParam=penalty,
        standardization=False,
    )
    linear_model = regression.fit(encoded.withColumn("_weight", col("_trust")))
    for _ in range(reweight_iterations):
        predictions = linear_model.transform(encoded)
        residual = col(label) - col("prediction")
        scale = (
            _CAUCHY_WIDTH
            * MAD_TO_DEVIATION
            * predictions.agg(typical_size(residual)).first()[0]
        )
        weight = col("_trust") / (1 + F.pow(residual / scale, 2))
        linear_model = regression.fit(
            predictions.withColumn("_weight", weight).drop("prediction")
        )
    return PipelineModel([*encoder.stages, linear_model])


def with_prediction(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Apply a model from `fit_linear` and drop its intermediate columns."""
    predictions = model.transform(df).withColumnRenamed("prediction", output_column)
    return predictions.drop(*set(predictions.columns) - {*df.columns, output_column})
