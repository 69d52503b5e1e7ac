"""Linear models trained with Spark ML and applied as plain column arithmetic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light L2 regularization keeps the weights finite when the training data is small or perfectly separable.
REGULARIZATION_STRENGTH = 0.01


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature column. With no weights, it predicts the intercept."""

    weights: dict[str, float]
    intercept: float = 0.0

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = [f"{weight!r}d * {feature}" for feature, weight in self.weights.items()]
        return F.expr(" + ".join([f"{self.intercept!r}d", *terms]))

    def probability(self) -> Column:
        """Convert `value` from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def _build_training_data(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    return df.select(
        vector.alias("features"), F.col(target_col).cast("double").alias("label")
    )


def _to_linear_model(spark_model, feature_cols: Sequence[str]) -> LinearModel:
    return LinearModel(
        dict(zip(feature_cols, spark_model.coefficients.toArray().tolist())),
        spark_model.intercept,
    )


def _target_varies(df: DataFrame, target_col: str) -> bool:
    return bool(df.selectExpr(f"min({target_col}) <> max({target_col})").first()[0])


def fit_regression(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit a ridge regression. If the input is empty or the target is constant, the model predicts zero."""
    if not _target_varies(df, target_col):
        return LinearModel({})
    spark_model = LinearRegression(
        solver="normal", regParam=REGULARIZATION_STRENGTH
    ).fit(_build_training_data(df, feature_cols, target_col))
    return _to_linear_model(spark_model, feature_cols)


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit a logistic regression on a boolean target. If either class is missing, the predicted probability is 0.5."""
    if not _target_varies(df, target_col):
        return LinearModel({})
    spark_model = LogisticRegression(regParam=REGULARIZATION_STRENGTH, tol=1e-4).fit(
        _build_training_data(df, feature_cols, target_col)
    )
    return _to_linear_model(spark_model, feature_cols)
