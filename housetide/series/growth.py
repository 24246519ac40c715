"""Long-term price growth per region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, regr_slope

from housetide.functions.dates import DAYS_PER_YEAR


def fit_growth_trends(prices_df: DataFrame, min_weeks: int = 26) -> DataFrame:
    """Fit a log-linear price trend per region and return its annual growth and goodness of fit.

    ``unexplained_share`` is 1 minus R-squared, and is null when the price is constant.
    """
    log_prices_df = prices_df.selectExpr(
        "region_id",
        f"unix_date(week_start) / {DAYS_PER_YEAR}D AS years",
        "ln(price) AS log_price",
    )
    return (
        log_prices_df.groupBy("region_id")
        .agg(
            count("*").alias("week_count"),
            regr_slope("log_price", "years").alias("slope"),
            avg("log_price").alias("mean_log_price"),
            expr("max(years) - avg(years) AS years_past_mean"),
            expr("try_divide(var_pop(years), var_pop(log_price)) AS variance_ratio"),
            expr("min(log_price) < max(log_price) AS varies"),
        )
        .filter(col("week_count") >= min_weeks)
        .selectExpr(
            "region_id",
            "week_count",
            "exp(slope) AS annual_factor",
            "exp(mean_log_price + slope * years_past_mean) AS fitted_price",
            "IF(varies, abs(1 - slope * slope * variance_ratio), NULL) AS unexplained_share",
        )
    )
