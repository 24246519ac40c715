SELECT * FROM report_weekly
