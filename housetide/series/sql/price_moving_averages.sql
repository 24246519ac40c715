SELECT
  own.*,
  avg(other.price) FILTER (own.week_start - other.week_start < 4 * 7) AS mean_4,
  avg(other.price) FILTER (own.week_start - other.week_start < 12 * 7) AS mean_12,
  avg(other.price) AS mean_52,
  count(*) AS weeks_in_52
FROM weekly_prices AS own
JOIN weekly_prices AS other USING (region_id)
WHERE own.week_start - other.week_start BETWEEN 0 AND 51 * 7
GROUP BY ALL
