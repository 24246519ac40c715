SELECT
  own.*,
  count(*) AS neighbour_count,
  median(other.price) AS neighbour_median,
  CASE WHEN own.price > 1.5 * neighbour_median THEN 'high'
    WHEN neighbour_median > 1.5 * own.price THEN 'low' END AS direction
FROM weekly_prices AS own
JOIN weekly_prices AS other USING (region_id)
WHERE abs(own.week_start - other.week_start) BETWEEN 7 AND 6 * 7
GROUP BY 1, 2, 3
HAVING neighbour_count >= 6 AND direction IS NOT NULL
