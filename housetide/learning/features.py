"""Weekly price-history features per region, computed without look-ahead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_list, log, sort_array

from housetide.functions.dates import WEEKS_PER_YEAR
from housetide.functions.numbers import median_of_sorted
from housetide.series.weekly import trailing_weeks_window

_LEVEL_WINDOW_WEEKS = 5


def with_price_history(prices: DataFrame) -> DataFrame:
    """Add ``log_price``, its rolling median ``level``, and 13- and 52-week means of ``level``."""
    recent_log_prices = sort_array(
        collect_list("log_price").over(trailing_weeks_window(_LEVEL_WINDOW_WEEKS))
    )
    return (
        prices.withColumn("log_price", log("price"))
        .withColumn("recent", recent_log_prices)
        .withColumn("level", median_of_sorted("recent"))
        .drop("recent")
        .withColumns(
            {
                "quarter_level": avg("level").over(trailing_weeks_window(13)),
                "year_level": avg("level").over(trailing_weeks_window(52)),
            }
        )
    )


def yearly_angle(week_no: str) -> str:
    """Return a SQL expression for a week's position in the yearly cycle, in radians."""
    return f"2 * pi() * ({week_no}) / {WEEKS_PER_YEAR}D"
