-- Complete rows only, same-hour rain flag, and each station's last row removed.
WITH c AS (
  SELECT station_code, Datetime, Precipitation, Pressure, Pressure_Max, Pressure_Min, Solar_Radiation, Temperature, Dew_Point, Temperature_Max, Temperature_Min, Dew_Point_Max, Dew_Point_Min, Humidity_Max, Humidity_Min, Humidity, Wind_Direction, Wind_Gust, Wind_Speed FROM $clean_input WHERE Precipitation IS NOT NULL AND Pressure IS NOT NULL AND Pressure_Max IS NOT NULL AND Pressure_Min IS NOT NULL AND Solar_Radiation IS NOT NULL AND Temperature IS NOT NULL AND Dew_Point IS NOT NULL AND Temperature_Max IS NOT NULL AND Temperature_Min IS NOT NULL AND Dew_Point_Max IS NOT NULL AND Dew_Point_Min IS NOT NULL AND Humidity_Max IS NOT NULL AND Humidity_Min IS NOT NULL AND Humidity IS NOT NULL AND Wind_Direction IS NOT NULL AND Wind_Gust IS NOT NULL AND Wind_Speed IS NOT NULL
), f AS (
  SELECT *, CAST(Precipitation > 0 AS INTEGER) AS Rain, max(Datetime) OVER (PARTITION BY station_code) AS last_t FROM c
)
SELECT * EXCLUDE (last_t) FROM f WHERE Datetime < last_t
