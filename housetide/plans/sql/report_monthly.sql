SELECT * FROM metro_peaks WHERE duration = '4 weeks'
