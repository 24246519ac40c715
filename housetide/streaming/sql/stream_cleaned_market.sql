-- with consolidated = delivered_rows
SELECT * FROM cleaned_market
