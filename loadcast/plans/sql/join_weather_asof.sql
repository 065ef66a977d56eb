SELECT * EXCLUDE (hdd, cdd) FROM $recent_weather
