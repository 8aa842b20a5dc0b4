-- Scaled train and test rows: the eight channels z-scored with the station's train statistics.
SELECT u.station_code, u.Datetime, u.split,
  u.Precipitation,
  (u.Pressure - z_Pressure.mean) / z_Pressure.scale AS Pressure,
  (u.Solar_Radiation - z_Solar_Radiation.mean) / z_Solar_Radiation.scale AS Solar_Radiation,
  (u.Temperature - z_Temperature.mean) / z_Temperature.scale AS Temperature,
  (u.Dew_Point - z_Dew_Point.mean) / z_Dew_Point.scale AS Dew_Point,
  (u.Humidity - z_Humidity.mean) / z_Humidity.scale AS Humidity,
  (u.Wind_Direction - z_Wind_Direction.mean) / z_Wind_Direction.scale AS Wind_Direction,
  (u.Wind_Gust - z_Wind_Gust.mean) / z_Wind_Gust.scale AS Wind_Gust,
  (u.Wind_Speed - z_Wind_Speed.mean) / z_Wind_Speed.scale AS Wind_Speed,
  u.Rain
FROM $scale_input u
LEFT JOIN $scale_stats z_Pressure ON z_Pressure.station_code = u.station_code AND z_Pressure.channel = 'Pressure'
LEFT JOIN $scale_stats z_Solar_Radiation ON z_Solar_Radiation.station_code = u.station_code AND z_Solar_Radiation.channel = 'Solar_Radiation'
LEFT JOIN $scale_stats z_Temperature ON z_Temperature.station_code = u.station_code AND z_Temperature.channel = 'Temperature'
LEFT JOIN $scale_stats z_Dew_Point ON z_Dew_Point.station_code = u.station_code AND z_Dew_Point.channel = 'Dew_Point'
LEFT JOIN $scale_stats z_Humidity ON z_Humidity.station_code = u.station_code AND z_Humidity.channel = 'Humidity'
LEFT JOIN $scale_stats z_Wind_Direction ON z_Wind_Direction.station_code = u.station_code AND z_Wind_Direction.channel = 'Wind_Direction'
LEFT JOIN $scale_stats z_Wind_Gust ON z_Wind_Gust.station_code = u.station_code AND z_Wind_Gust.channel = 'Wind_Gust'
LEFT JOIN $scale_stats z_Wind_Speed ON z_Wind_Speed.station_code = u.station_code AND z_Wind_Speed.channel = 'Wind_Speed'
