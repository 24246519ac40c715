WITH quarterly AS (
  SELECT
    state_name,
    region_name,
    date_trunc('quarter', period_begin)::DATE AS quarter_start,
    avg(avg_active_listings) AS listings
  FROM sale_price_weekly
  WHERE state_name IS NOT NULL AND region_name IS NOT NULL AND period_begin IS NOT NULL
    AND avg_active_listings > 0
  GROUP BY ALL
), compared AS (
  SELECT
    later.* EXCLUDE (listings),
    CASE WHEN earlier.listings < 100 THEN 'small' WHEN earlier.listings < 1000 THEN 'medium'
      ELSE 'large' END AS size_band,
    later.listings,
    earlier.listings AS prior_listings
  FROM quarterly AS later
  JOIN quarterly AS earlier USING (state_name, region_name)
  WHERE earlier.quarter_start = later.quarter_start - INTERVAL 1 YEAR
)
SELECT
  own.*,
  count(peer.listings) AS peer_count,
  own.listings / own.prior_listings AS own_factor,
  sum(peer.listings) / sum(peer.prior_listings) AS peer_factor,
  own_factor / peer_factor AS relative_factor
FROM compared AS own
LEFT JOIN compared AS peer
  ON peer.quarter_start = own.quarter_start AND peer.size_band = own.size_band
  AND (peer.state_name != own.state_name OR peer.region_name != own.region_name)
GROUP BY 1, 2, 3, 4, 5, 6
