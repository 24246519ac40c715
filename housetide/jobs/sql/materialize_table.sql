SELECT * FROM staged_market
