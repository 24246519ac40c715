-- Decimal means are rounded in whole billionths, because a decimal division goes through doubles.
WITH totals AS (
  SELECT
    period_begin, period_end, state_name, region_type, region_name, duration,
    count(*) AS count_regions,
    avg(active_listings) AS listings,
    [
      list(median_sale_price),
      list(median_sale_ppsf),
      list(pct_active_listings_with_price_drops),
      list(median_days_on_market),
      list(adj_avg_homes_sold)
    ]
    .list_transform(lambda x: {total: (list_sum(x) * 1000000000)::HUGEINT, n: list_count(x)})
    .list_transform(lambda x: sign(x.total) * ((2 * abs(x.total) + x.n) // (2 * x.n))) AS billionths
  FROM labelled_facts
  WHERE region_type = 'metro' AND duration = '1 weeks'
  GROUP BY period_begin, period_end, state_name, region_type, region_name, duration
)
SELECT
  * EXCLUDE (listings, billionths),
  billionths[1] / 1e9 AS avg_median_sale_price,
  billionths[2] / 1e9 AS avg_median_sale_ppsf,
  listings AS avg_active_listings,
  billionths[3] / 1e7 AS avg_active_listings_with_price_drops,
  billionths[4] / 1e9 AS avg_median_days_on_market,
  billionths[5] / 1e9 AS avg_homes_sold
FROM totals
