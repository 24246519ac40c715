SELECT * FROM star_join WHERE region_type = 'metro' AND duration = '1 weeks'
