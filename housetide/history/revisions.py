"""Track changes to the publisher's measures between deliveries.

Rows with a null key column cannot be tracked over time and are ignored throughout.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    explode,
    expr,
    lag,
    struct,
)

from housetide.functions.keys import all_not_null
from housetide.functions.numbers import finite_or_null, is_positive
from housetide.operators.versions import build_version_history
from housetide.schema import CONTENT_COLUMNS, LAKE_KEY
from housetide.sources.scratch import materialize


def get_delivered_prices(deliveries: DataFrame) -> DataFrame:
    """Return the key, ``delivered_at`` and ``price`` of rows with a complete key and valid price."""
    priced_rows = _filter_priced_rows(deliveries)
    return priced_rows.selectExpr(
        *LAKE_KEY, "delivered_at", "median_sale_price AS price"
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return each key's maximum price in its latest delivery from ``get_delivered_prices``."""
    latest = F.max(struct("delivered_at", "price")).alias("latest")
    return prices.groupBy(*LAKE_KEY).agg(latest).select(*LAKE_KEY, "latest.*")


def find_changed_keys(deliveries: DataFrame) -> DataFrame:
    """Return the keys that each delivery added, dropped or revised relative to the previous one.

    A key's content is its set of distinct rows. The sets are compared by grouping on the actual
    column values, which avoids collecting all of a key's rows in a single task.
    """
    comparison_key = ("delivered_at", "previous_at", *LAKE_KEY)
    rows = deliveries.filter(all_not_null(*LAKE_KEY)).withColumnRenamed(
        "delivered_at", "side_at"
    )
    return (
        rows.join(_pair_consecutive_deliveries(deliveries), "side_at")
        .groupBy(*comparison_key, *CONTENT_COLUMNS)
        .agg(
            expr("any(side_at = previous_at) AS in_earlier"),
            expr("any(side_at = delivered_at) AS in_later"),
        )
        .groupBy(*comparison_key)
        .agg(
            count_if("in_earlier").alias("rows_before"),
            count_if("in_later").alias("rows_after"),
            expr("any(in_earlier != in_later) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            *comparison_key,
            "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'dropped' "
            "ELSE 'revised' END AS change_type",
            "rows_before",
            "rows_after",
        )
    )


def find_stale_prices(lake_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return keys whose maximum price differs between the lake and their latest priced delivery."""
    stored_prices = (
        _filter_priced_rows(lake_rows)
        .groupBy(*LAKE_KEY)
        .agg(F.max("median_sale_price").alias("stored_price"))
    )
    current_prices = get_latest_prices(get_delivered_prices(deliveries)).selectExpr(
        *LAKE_KEY, "price AS current_price", "delivered_at"
    )
    return (
        stored_prices.join(current_prices, list(LAKE_KEY))
        .filter("current_price != stored_price")
        .withColumn("price_factor", expr("current_price / stored_price"))
    )


def build_measure_versions(deliveries: DataFrame) -> DataFrame:
    """Build each key's price and listings history, with delivery times as validity bounds."""
    measures = (
        deliveries.filter(all_not_null(*LAKE_KEY))
        .groupBy(*LAKE_KEY, "delivered_at")
        .agg(
            F.max(finite_or_null("median_sale_price")).alias("price"),
            F.max("active_listings").cast("bigint").alias("listings"),
        )
    )
    return build_version_history(
        measures, LAKE_KEY, "delivered_at", ["price", "listings"]
    )


def get_successive_prices(prices: DataFrame) -> DataFrame:
    """Pair each key's maximum ``price`` per delivery with that of its previous priced delivery."""
    key_window = Window.partitionBy(*LAKE_KEY).orderBy("delivered_at")
    return (
        prices.groupBy(*LAKE_KEY, "delivered_at")
        .agg(F.max("price").alias("price"))
        .select(
            *LAKE_KEY,
            "delivered_at",
            lag("delivered_at").over(key_window).alias("previous_at"),
            "price",
            lag("price").over(key_window).alias("previous_price"),
        )
        .filter(all_not_null("previous_price"))
        .withColumn("price_factor", expr("price / previous_price"))
    )


def summarize_revisions_by_age(deliveries: DataFrame) -> DataFrame:
    """Summarize how often and how much redelivered prices change, by full weeks since period end."""
    relative_change = expr("nullif(abs(price_factor - 1), 0)")
    return (
        get_successive_prices(get_delivered_prices(deliveries))
        .groupBy(expr("floor(datediff(delivered_at, period_end) / 7) AS weeks_old"))
        .agg(
            count("*").alias("repeated_prices"),
            count(relative_change).alias("revised_prices"),
            avg(relative_change).alias("mean_change"),
            F.max(relative_change).alias("largest_change"),
        )
    )


def _filter_priced_rows(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null(*LAKE_KEY) & is_positive("median_sale_price"))


def _pair_consecutive_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each pair of consecutive delivery timestamps, with one row per side of the pair.

    Deliveries are weekly, so all timestamps fit in a single array.
    """
    return materialize(
        deliveries.selectExpr("sort_array(collect_set(delivered_at)) AS times")
        .selectExpr("times", "posexplode(times) AS (position, delivered_at)")
        .filter("position > 0")
        .selectExpr("delivered_at", "get(times, position - 1) AS previous_at")
        .withColumn("side_at", explode(array("previous_at", "delivered_at")))
    )
