SELECT * FROM metro_peaks WHERE duration = '1 weeks'
