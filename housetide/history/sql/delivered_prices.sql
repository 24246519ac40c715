SELECT period_begin, period_end, region_id, duration, delivered_at, max(median_sale_price) AS price
FROM keyed_deliveries
WHERE median_sale_price > 0 AND isfinite(median_sale_price)
GROUP BY ALL
