"""Ordinary least squares regression per group in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

# A predictor is collinear if earlier ones explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-10
# A variance below this fraction of the squared mean is treated as rounding error in a constant.
_ROUNDING_TOLERANCE = 1e-24


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit a linear regression of ``target`` on a small set of predictors; inputs must be non-null.

    Returns the keys, ``row_count``, ``intercept``, a coefficient column named after each predictor,
    and ``rmse``. A predictor that is constant or collinear with earlier ones gets coefficient 0.
    Only covariances are shuffled; Gaussian elimination then runs on them as column expressions.
    """
    columns = [*predictors, target]
    target_idx = len(predictors)
    fit = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *(expr(f"avg({name}) AS mean_{i}") for i, name in enumerate(columns)),
        *(
            expr(f"covar_pop({columns[i]}, {columns[j]}) AS c_{i}_{j}")
            for i, j in _index_pairs(0, target_idx)
        ),
    )
    thresholds = [
        f"c_{i}_{i} * {_COLLINEARITY_TOLERANCE} + pow(mean_{i}, 2) * {_ROUNDING_TOLERANCE}"
        for i in range(target_idx)
    ]
    fit = fit.selectExpr(
        "*", *(f"{threshold} AS floor_{i}" for i, threshold in enumerate(thresholds))
    )

    for p in range(target_idx):
        fit = fit.selectExpr(
            "*", f"IF(c_{p}_{p} > floor_{p}, 1 / c_{p}_{p}, 0) AS inverse_{p}"
        )
        fit = fit.withColumns(
            {
                f"c_{i}_{j}": expr(f"c_{i}_{j} - c_{p}_{i} * c_{p}_{j} * inverse_{p}")
                for i, j in _index_pairs(p + 1, target_idx)
            }
        )
    for p in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - c_{p}_{j} * {columns[j]}" for j in range(p + 1, target_idx)
        )
        fit = fit.selectExpr(
            "*", f"(c_{p}_{target_idx}{solved_terms}) * inverse_{p} AS {columns[p]}"
        )

    mean_terms = "".join(f" - {name} * mean_{i}" for i, name in enumerate(predictors))
    return fit.selectExpr(
        *keys,
        "row_count",
        f"mean_{target_idx}{mean_terms} AS intercept",
        *predictors,
        f"sqrt(greatest(c_{target_idx}_{target_idx}, 0)) AS rmse",
    )


def _index_pairs(first: int, last: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(first, last + 1), 2))
