SELECT * FROM metro_peaks WHERE duration = '12 weeks'
