"""Track regions across name and id changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, to_date

from housetide.functions.keys import all_not_null
from housetide.operators.components import connected_components
from housetide.operators.joins import null_safe_join
from housetide.operators.versions import build_version_history
from housetide.sources.scratch import materialize


def build_name_history(feed: DataFrame) -> DataFrame:
    """Build the name history of each region id, using the minimum name if a day has several."""
    daily_names = (
        feed.filter(all_not_null("region_id", "region_name", "period_end"))
        .groupBy("region_id", to_date("period_end").alias("day"))
        .agg(F.min("region_name").alias("region_name"))
    )
    history = build_version_history(daily_names, ["region_id"], "day", ["region_name"])
    return history.withColumn("is_current", col("valid_to").isNull())


def build_identity_groups(feed: DataFrame) -> DataFrame:
    """Group the region ids that are transitively connected by shared names.

    Each id gets an edge only to the minimum id for each of its names. This yields the same connected
    components as linking all ids that share a name, with at most one edge per (id, name) pair.
    """
    region_names = materialize(
        feed.filter(all_not_null("region_id"))
        .selectExpr("region_id", "nullif(region_name, '') AS name")
        .distinct()
    )
    named_regions = region_names.filter(all_not_null("name"))
    min_id_by_name = named_regions.groupBy("name").agg(
        F.min("region_id").alias("owner")
    )
    region_names = null_safe_join(region_names, min_id_by_name, ["name"], "left")
    components = connected_components(region_names.select("region_id", "owner"))
    regions = (
        region_names.groupBy("region_id")
        .agg(expr("count_if(region_id = owner) AS names_owned"))
        .join(components.withColumnRenamed("node", "region_id"), "region_id", "left")
        .withColumn("group_id", coalesce("root", "region_id"))
    )
    group_stats = regions.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("names_owned").alias("name_count")
    )
    return null_safe_join(
        regions.select("region_id", "group_id"), group_stats, ["group_id"]
    )


def link_price_histories(prices: DataFrame, identity_groups: DataFrame) -> DataFrame:
    """Assign each weekly price the ``place_id`` of the series it belongs to.

    Ids in an identity group use the group id only if their weeks never overlap. If two report in
    the same week, they may be different places with the same name, so all keep their own ids.
    """
    group_prices = prices.join(
        materialize(identity_groups.select("region_id", "group_id")), "region_id"
    )
    weekly_counts = group_prices.groupBy("group_id", "week_start").agg(
        count("*").alias("ids")
    )
    link_flags = weekly_counts.groupBy("group_id").agg(
        expr("max(ids) = 1 AS in_succession")
    )
    return null_safe_join(group_prices, link_flags, ["group_id"]).selectExpr(
        "IF(in_succession, group_id, region_id) AS place_id",
        "week_start",
        "price",
        "region_id",
    )
