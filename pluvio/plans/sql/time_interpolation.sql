-- Linear interpolation in time between the nearest known values; last value carried to the end.
WITH k AS (
  SELECT *,
  last_value(CASE WHEN Precipitation IS NOT NULL THEN {'t': Datetime, 'v': Precipitation} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Precipitation,
  first_value(CASE WHEN Precipitation IS NOT NULL THEN {'t': Datetime, 'v': Precipitation} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Precipitation,
  last_value(CASE WHEN Pressure IS NOT NULL THEN {'t': Datetime, 'v': Pressure} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Pressure,
  first_value(CASE WHEN Pressure IS NOT NULL THEN {'t': Datetime, 'v': Pressure} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Pressure,
  last_value(CASE WHEN Pressure_Max IS NOT NULL THEN {'t': Datetime, 'v': Pressure_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Pressure_Max,
  first_value(CASE WHEN Pressure_Max IS NOT NULL THEN {'t': Datetime, 'v': Pressure_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Pressure_Max,
  last_value(CASE WHEN Pressure_Min IS NOT NULL THEN {'t': Datetime, 'v': Pressure_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Pressure_Min,
  first_value(CASE WHEN Pressure_Min IS NOT NULL THEN {'t': Datetime, 'v': Pressure_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Pressure_Min,
  last_value(CASE WHEN Solar_Radiation IS NOT NULL THEN {'t': Datetime, 'v': Solar_Radiation} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Solar_Radiation,
  first_value(CASE WHEN Solar_Radiation IS NOT NULL THEN {'t': Datetime, 'v': Solar_Radiation} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Solar_Radiation,
  last_value(CASE WHEN Temperature IS NOT NULL THEN {'t': Datetime, 'v': Temperature} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Temperature,
  first_value(CASE WHEN Temperature IS NOT NULL THEN {'t': Datetime, 'v': Temperature} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Temperature,
  last_value(CASE WHEN Dew_Point IS NOT NULL THEN {'t': Datetime, 'v': Dew_Point} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Dew_Point,
  first_value(CASE WHEN Dew_Point IS NOT NULL THEN {'t': Datetime, 'v': Dew_Point} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Dew_Point,
  last_value(CASE WHEN Temperature_Max IS NOT NULL THEN {'t': Datetime, 'v': Temperature_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Temperature_Max,
  first_value(CASE WHEN Temperature_Max IS NOT NULL THEN {'t': Datetime, 'v': Temperature_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Temperature_Max,
  last_value(CASE WHEN Temperature_Min IS NOT NULL THEN {'t': Datetime, 'v': Temperature_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Temperature_Min,
  first_value(CASE WHEN Temperature_Min IS NOT NULL THEN {'t': Datetime, 'v': Temperature_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Temperature_Min,
  last_value(CASE WHEN Dew_Point_Max IS NOT NULL THEN {'t': Datetime, 'v': Dew_Point_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Dew_Point_Max,
  first_value(CASE WHEN Dew_Point_Max IS NOT NULL THEN {'t': Datetime, 'v': Dew_Point_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Dew_Point_Max,
  last_value(CASE WHEN Dew_Point_Min IS NOT NULL THEN {'t': Datetime, 'v': Dew_Point_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Dew_Point_Min,
  first_value(CASE WHEN Dew_Point_Min IS NOT NULL THEN {'t': Datetime, 'v': Dew_Point_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Dew_Point_Min,
  last_value(CASE WHEN Humidity_Max IS NOT NULL THEN {'t': Datetime, 'v': Humidity_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Humidity_Max,
  first_value(CASE WHEN Humidity_Max IS NOT NULL THEN {'t': Datetime, 'v': Humidity_Max} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Humidity_Max,
  last_value(CASE WHEN Humidity_Min IS NOT NULL THEN {'t': Datetime, 'v': Humidity_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Humidity_Min,
  first_value(CASE WHEN Humidity_Min IS NOT NULL THEN {'t': Datetime, 'v': Humidity_Min} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Humidity_Min,
  last_value(CASE WHEN Humidity IS NOT NULL THEN {'t': Datetime, 'v': Humidity} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Humidity,
  first_value(CASE WHEN Humidity IS NOT NULL THEN {'t': Datetime, 'v': Humidity} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Humidity,
  last_value(CASE WHEN Wind_Direction IS NOT NULL THEN {'t': Datetime, 'v': Wind_Direction} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Wind_Direction,
  first_value(CASE WHEN Wind_Direction IS NOT NULL THEN {'t': Datetime, 'v': Wind_Direction} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Wind_Direction,
  last_value(CASE WHEN Wind_Gust IS NOT NULL THEN {'t': Datetime, 'v': Wind_Gust} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Wind_Gust,
  first_value(CASE WHEN Wind_Gust IS NOT NULL THEN {'t': Datetime, 'v': Wind_Gust} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Wind_Gust,
  last_value(CASE WHEN Wind_Speed IS NOT NULL THEN {'t': Datetime, 'v': Wind_Speed} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_Wind_Speed,
  first_value(CASE WHEN Wind_Speed IS NOT NULL THEN {'t': Datetime, 'v': Wind_Speed} END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY Datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_Wind_Speed
  FROM $interp_input
)
SELECT station_code, Datetime, observed,
  CASE WHEN Precipitation IS NOT NULL THEN Precipitation WHEN p_Precipitation IS NULL THEN NULL WHEN n_Precipitation IS NULL THEN p_Precipitation.v ELSE p_Precipitation.v + (n_Precipitation.v - p_Precipitation.v) * (epoch(Datetime) - epoch(p_Precipitation.t)) / (epoch(n_Precipitation.t) - epoch(p_Precipitation.t)) END AS Precipitation,
  CASE WHEN Pressure IS NOT NULL THEN Pressure WHEN p_Pressure IS NULL THEN NULL WHEN n_Pressure IS NULL THEN p_Pressure.v ELSE p_Pressure.v + (n_Pressure.v - p_Pressure.v) * (epoch(Datetime) - epoch(p_Pressure.t)) / (epoch(n_Pressure.t) - epoch(p_Pressure.t)) END AS Pressure,
  CASE WHEN Pressure_Max IS NOT NULL THEN Pressure_Max WHEN p_Pressure_Max IS NULL THEN NULL WHEN n_Pressure_Max IS NULL THEN p_Pressure_Max.v ELSE p_Pressure_Max.v + (n_Pressure_Max.v - p_Pressure_Max.v) * (epoch(Datetime) - epoch(p_Pressure_Max.t)) / (epoch(n_Pressure_Max.t) - epoch(p_Pressure_Max.t)) END AS Pressure_Max,
  CASE WHEN Pressure_Min IS NOT NULL THEN Pressure_Min WHEN p_Pressure_Min IS NULL THEN NULL WHEN n_Pressure_Min IS NULL THEN p_Pressure_Min.v ELSE p_Pressure_Min.v + (n_Pressure_Min.v - p_Pressure_Min.v) * (epoch(Datetime) - epoch(p_Pressure_Min.t)) / (epoch(n_Pressure_Min.t) - epoch(p_Pressure_Min.t)) END AS Pressure_Min,
  CASE WHEN Solar_Radiation IS NOT NULL THEN Solar_Radiation WHEN p_Solar_Radiation IS NULL THEN NULL WHEN n_Solar_Radiation IS NULL THEN p_Solar_Radiation.v ELSE p_Solar_Radiation.v + (n_Solar_Radiation.v - p_Solar_Radiation.v) * (epoch(Datetime) - epoch(p_Solar_Radiation.t)) / (epoch(n_Solar_Radiation.t) - epoch(p_Solar_Radiation.t)) END AS Solar_Radiation,
  CASE WHEN Temperature IS NOT NULL THEN Temperature WHEN p_Temperature IS NULL THEN NULL WHEN n_Temperature IS NULL THEN p_Temperature.v ELSE p_Temperature.v + (n_Temperature.v - p_Temperature.v) * (epoch(Datetime) - epoch(p_Temperature.t)) / (epoch(n_Temperature.t) - epoch(p_Temperature.t)) END AS Temperature,
  CASE WHEN Dew_Point IS NOT NULL THEN Dew_Point WHEN p_Dew_Point IS NULL THEN NULL WHEN n_Dew_Point IS NULL THEN p_Dew_Point.v ELSE p_Dew_Point.v + (n_Dew_Point.v - p_Dew_Point.v) * (epoch(Datetime) - epoch(p_Dew_Point.t)) / (epoch(n_Dew_Point.t) - epoch(p_Dew_Point.t)) END AS Dew_Point,
  CASE WHEN Temperature_Max IS NOT NULL THEN Temperature_Max WHEN p_Temperature_Max IS NULL THEN NULL WHEN n_Temperature_Max IS NULL THEN p_Temperature_Max.v ELSE p_Temperature_Max.v + (n_Temperature_Max.v - p_Temperature_Max.v) * (epoch(Datetime) - epoch(p_Temperature_Max.t)) / (epoch(n_Temperature_Max.t) - epoch(p_Temperature_Max.t)) END AS Temperature_Max,
  CASE WHEN Temperature_Min IS NOT NULL THEN Temperature_Min WHEN p_Temperature_Min IS NULL THEN NULL WHEN n_Temperature_Min IS NULL THEN p_Temperature_Min.v ELSE p_Temperature_Min.v + (n_Temperature_Min.v - p_Temperature_Min.v) * (epoch(Datetime) - epoch(p_Temperature_Min.t)) / (epoch(n_Temperature_Min.t) - epoch(p_Temperature_Min.t)) END AS Temperature_Min,
  CASE WHEN Dew_Point_Max IS NOT NULL THEN Dew_Point_Max WHEN p_Dew_Point_Max IS NULL THEN NULL WHEN n_Dew_Point_Max IS NULL THEN p_Dew_Point_Max.v ELSE p_Dew_Point_Max.v + (n_Dew_Point_Max.v - p_Dew_Point_Max.v) * (epoch(Datetime) - epoch(p_Dew_Point_Max.t)) / (epoch(n_Dew_Point_Max.t) - epoch(p_Dew_Point_Max.t)) END AS Dew_Point_Max,
  CASE WHEN Dew_Point_Min IS NOT NULL THEN Dew_Point_Min WHEN p_Dew_Point_Min IS NULL THEN NULL WHEN n_Dew_Point_Min IS NULL THEN p_Dew_Point_Min.v ELSE p_Dew_Point_Min.v + (n_Dew_Point_Min.v - p_Dew_Point_Min.v) * (epoch(Datetime) - epoch(p_Dew_Point_Min.t)) / (epoch(n_Dew_Point_Min.t) - epoch(p_Dew_Point_Min.t)) END AS Dew_Point_Min,
  CASE WHEN Humidity_Max IS NOT NULL THEN Humidity_Max WHEN p_Humidity_Max IS NULL THEN NULL WHEN n_Humidity_Max IS NULL THEN p_Humidity_Max.v ELSE p_Humidity_Max.v + (n_Humidity_Max.v - p_Humidity_Max.v) * (epoch(Datetime) - epoch(p_Humidity_Max.t)) / (epoch(n_Humidity_Max.t) - epoch(p_Humidity_Max.t)) END AS Humidity_Max,
  CASE WHEN Humidity_Min IS NOT NULL THEN Humidity_Min WHEN p_Humidity_Min IS NULL THEN NULL WHEN n_Humidity_Min IS NULL THEN p_Humidity_Min.v ELSE p_Humidity_Min.v + (n_Humidity_Min.v - p_Humidity_Min.v) * (epoch(Datetime) - epoch(p_Humidity_Min.t)) / (epoch(n_Humidity_Min.t) - epoch(p_Humidity_Min.t)) END AS Humidity_Min,
  CASE WHEN Humidity IS NOT NULL THEN Humidity WHEN p_Humidity IS NULL THEN NULL WHEN n_Humidity IS NULL THEN p_Humidity.v ELSE p_Humidity.v + (n_Humidity.v - p_Humidity.v) * (epoch(Datetime) - epoch(p_Humidity.t)) / (epoch(n_Humidity.t) - epoch(p_Humidity.t)) END AS Humidity,
  CASE WHEN Wind_Direction IS NOT NULL THEN Wind_Direction WHEN p_Wind_Direction IS NULL THEN NULL WHEN n_Wind_Direction IS NULL THEN p_Wind_Direction.v ELSE p_Wind_Direction.v + (n_Wind_Direction.v - p_Wind_Direction.v) * (epoch(Datetime) - epoch(p_Wind_Direction.t)) / (epoch(n_Wind_Direction.t) - epoch(p_Wind_Direction.t)) END AS Wind_Direction,
  CASE WHEN Wind_Gust IS NOT NULL THEN Wind_Gust WHEN p_Wind_Gust IS NULL THEN NULL WHEN n_Wind_Gust IS NULL THEN p_Wind_Gust.v ELSE p_Wind_Gust.v + (n_Wind_Gust.v - p_Wind_Gust.v) * (epoch(Datetime) - epoch(p_Wind_Gust.t)) / (epoch(n_Wind_Gust.t) - epoch(p_Wind_Gust.t)) END AS Wind_Gust,
  CASE WHEN Wind_Speed IS NOT NULL THEN Wind_Speed WHEN p_Wind_Speed IS NULL THEN NULL WHEN n_Wind_Speed IS NULL THEN p_Wind_Speed.v ELSE p_Wind_Speed.v + (n_Wind_Speed.v - p_Wind_Speed.v) * (epoch(Datetime) - epoch(p_Wind_Speed.t)) / (epoch(n_Wind_Speed.t) - epoch(p_Wind_Speed.t)) END AS Wind_Speed
FROM k
