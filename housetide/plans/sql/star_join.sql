SELECT
  period_begin, period_end, state_name, region_type, region_name, duration,
  region_id, median_sale_price
FROM labelled_facts
