SELECT *, date_trunc('month', period_begin)::DATE AS period_month FROM market_lake
