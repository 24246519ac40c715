SELECT period_begin, period_end, last_updated FROM staged_market
