"""Linear models that are trained with MLlib and applied as column expressions."""

from collections.abc import Collection, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def with_features(
    df: DataFrame, features: Mapping[str, str], limit: float
) -> DataFrame:
    """Add SQL expressions as columns, with nulls set to 0 and outliers clamped to +/-``limit``."""
    return df.selectExpr(
        "*",
        *(
            f"greatest(least(nvl(double({expr}), 0), {limit}), -{limit}) AS {name}"
            for name, expr in features.items()
        ),
    )


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Collection[str],
) -> Column:
    """Fit to the ``label`` column and return the linear score, or 0 if ``examples`` is empty."""
    if examples.isEmpty():
        return lit(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples).select("features", "label"))
    weights = model.coefficients.toArray().tolist()
    terms = (col(name) * weight for name, weight in zip(features, weights))
    return sum(terms, lit(model.intercept))
