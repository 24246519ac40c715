SELECT * FROM scan_tsv ANTI JOIN market_lake USING (period_begin, period_end, region_id, duration)
