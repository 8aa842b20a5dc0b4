-- One row per station and hour from its first to its last timestamp, anchored at the first.
WITH spans AS (
  SELECT station_code, min(Datetime) AS t0, max(Datetime) AS t1 FROM $grid_input GROUP BY station_code
), g AS (
  SELECT station_code, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS Datetime FROM spans
)
SELECT g.station_code, g.Datetime, i.station_code IS NOT NULL AS observed, i.Precipitation, i.Pressure, i.Pressure_Max, i.Pressure_Min, i.Solar_Radiation, i.Temperature, i.Dew_Point, i.Temperature_Max, i.Temperature_Min, i.Dew_Point_Max, i.Dew_Point_Min, i.Humidity_Max, i.Humidity_Min, i.Humidity, i.Wind_Direction, i.Wind_Gust, i.Wind_Speed
FROM g LEFT JOIN $grid_input i ON i.station_code = g.station_code AND i.Datetime = g.Datetime
