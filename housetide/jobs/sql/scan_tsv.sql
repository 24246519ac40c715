SELECT
  times[1] AS period_begin,
  times[2] AS period_end,
  texts[3] AS region_type,
  longs[4] AS region_type_id,
  texts[5] AS region_name,
  longs[6] AS region_id,
  texts[7] AS duration,
  doubles[8] AS adjusted_average_new_listings,
  doubles[9] AS adjusted_average_new_listings_yoy,
  doubles[10] AS average_pending_sales_listing_updates,
  doubles[11] AS average_pending_sales_listing_updates_yoy,
  ints[12] AS off_market_in_two_weeks,
  doubles[13] AS off_market_in_two_weeks_yoy,
  doubles[14] AS adjusted_average_homes_sold,
  doubles[15] AS adjusted_average_homes_sold_yoy,
  doubles[16] AS median_new_listing_price,
  doubles[17] AS median_new_listing_price_yoy,
  doubles[18] AS median_sale_price,
  doubles[19] AS median_sale_price_yoy,
  doubles[20] AS median_days_to_close,
  doubles[21] AS median_days_to_close_yoy,
  doubles[22] AS median_new_listing_ppsf,
  doubles[23] AS median_new_listing_ppsf_yoy,
  ints[24] AS active_listings,
  doubles[25] AS active_listings_yoy,
  doubles[26] AS median_days_on_market,
  doubles[27] AS median_days_on_market_yoy,
  doubles[28] AS percent_active_listings_with_price_drops,
  doubles[29] AS percent_active_listings_with_price_drops_yoy,
  doubles[30] AS age_of_inventory,
  doubles[31] AS age_of_inventory_yoy,
  doubles[32] AS weeks_of_supply,
  doubles[33] AS weeks_of_supply_yoy,
  doubles[34] AS median_pending_sqft,
  doubles[35] AS median_pending_sqft_yoy,
  doubles[36] AS average_sale_to_list_ratio,
  doubles[37] AS average_sale_to_list_ratio_yoy,
  doubles[38] AS median_sale_ppsf,
  doubles[39] AS median_sale_ppsf_yoy,
  times[40] AS last_updated
FROM snapshot_cells
WHERE line_no != 1 AND NOT is_blank
