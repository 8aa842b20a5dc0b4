SELECT station_code, Datetime, Precipitation, Pressure, Solar_Radiation, Temperature, Dew_Point, Humidity, Wind_Direction, Wind_Gust, Wind_Speed, Rain FROM $reduce_input
