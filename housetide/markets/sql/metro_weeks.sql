SELECT *, year(period_begin)::INTEGER AS period_year
FROM cleaned_market
WHERE region_type = 'metro' AND duration = '1 weeks' AND period_begin IS NOT NULL
