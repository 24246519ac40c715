SELECT
  period_begin, period_end, region_type, region_type_id, region_name, region_id, duration,
  active_listings::BIGINT AS active_listings,
  percent_active_listings_with_price_drops AS pct_active_listings_with_price_drops,
  adjusted_average_new_listings AS adj_avg_new_listings,
  average_pending_sales_listing_updates AS avg_pending_sales_listing_updates,
  adjusted_average_homes_sold AS adj_avg_homes_sold,
  average_sale_to_list_ratio AS avg_sale_to_list_ratio,
  median_sale_price,
  median_sale_ppsf,
  median_new_listing_price,
  median_new_listing_ppsf,
  median_days_on_market,
  median_days_to_close,
  median_pending_sqft,
  age_of_inventory,
  weeks_of_supply,
  off_market_in_two_weeks::BIGINT AS off_market_in_two_weeks,
  active_listings_yoy,
  percent_active_listings_with_price_drops_yoy AS pct_active_listings_with_price_drops_yoy,
  adjusted_average_new_listings_yoy AS adj_avg_new_listings_yoy,
  average_pending_sales_listing_updates_yoy AS avg_pending_sales_listing_updates_yoy,
  adjusted_average_homes_sold_yoy AS adj_avg_homes_sold_yoy,
  average_sale_to_list_ratio_yoy AS avg_sale_to_list_ratio_yoy,
  median_sale_price_yoy,
  median_sale_ppsf_yoy,
  median_new_listing_price_yoy,
  median_new_listing_ppsf_yoy,
  median_days_on_market_yoy,
  median_days_to_close_yoy,
  median_pending_sqft_yoy,
  age_of_inventory_yoy,
  weeks_of_supply_yoy,
  off_market_in_two_weeks_yoy,
  last_updated
FROM consolidated
