-- Every report with the climate series of its date and their interactions.
SELECT report_id, location, date, oni, dmi, rh, aqi,
    mean_wind_speed_kmh * highest_60_min_rainfall_mm AS wind_x_rain,
    oni * mean_temperature_c AS oni_x_temp,
    dmi * highest_60_min_rainfall_mm AS dmi_x_rainfall,
    rh * mean_temperature_c AS heat_index_proxy,
    aqi * (maximum_temperature_c - minimum_temperature_c) AS aqi_x_temp_range
FROM {finite_reports} LEFT JOIN {finite_climate_series} USING (date)
