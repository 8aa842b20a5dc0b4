-- Per station and scaled channel: train rows, mean, population std, scale.
WITH l AS (SELECT station_code, 'Pressure' AS channel, Pressure AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Solar_Radiation' AS channel, Solar_Radiation AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Temperature' AS channel, Temperature AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Dew_Point' AS channel, Dew_Point AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Humidity' AS channel, Humidity AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Wind_Direction' AS channel, Wind_Direction AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Wind_Gust' AS channel, Wind_Gust AS x FROM $stats_input WHERE split = 'train' UNION ALL SELECT station_code, 'Wind_Speed' AS channel, Wind_Speed AS x FROM $stats_input WHERE split = 'train'),
s AS (SELECT station_code, channel, count(*) AS train_rows, avg(x) AS mean, stddev_pop(x) AS std FROM l GROUP BY ALL)
SELECT station_code, channel, train_rows, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
