-- Curated hourly rows: distinct raw rows, Datetime parsed, hours with two or more
-- distinct versions held back, -9999 nulled, measures under clean names.
WITH distinct_raw AS (
  SELECT DISTINCT * FROM $raw_readings
), keyed AS (
  SELECT *,
    CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
          AND regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(obs_date || ' ' || obs_time, '%Y-%m-%d %H:%M') END AS Datetime
  FROM distinct_raw
), versions AS (
  SELECT *, count(*) OVER (PARTITION BY station_code, Datetime) AS n_versions
  FROM keyed WHERE Datetime IS NOT NULL
)
SELECT r.station_code, CAST(r.Datetime AS TIMESTAMP) AS Datetime, r.record_index,
  CASE WHEN r.precipitacao_total_horario_mm = -9999 THEN NULL ELSE r.precipitacao_total_horario_mm END AS Precipitation,
  CASE WHEN r.pressao_atm_estacao_horaria_mb = -9999 THEN NULL ELSE r.pressao_atm_estacao_horaria_mb END AS Pressure,
  CASE WHEN r.pressao_atm_max_hora_ant_mb = -9999 THEN NULL ELSE r.pressao_atm_max_hora_ant_mb END AS Pressure_Max,
  CASE WHEN r.pressao_atm_min_hora_ant_mb = -9999 THEN NULL ELSE r.pressao_atm_min_hora_ant_mb END AS Pressure_Min,
  CASE WHEN r.radiacao_global_kj_m2 = -9999 THEN NULL ELSE r.radiacao_global_kj_m2 END AS Solar_Radiation,
  CASE WHEN r.temperatura_ar_bulbo_seco_c = -9999 THEN NULL ELSE r.temperatura_ar_bulbo_seco_c END AS Temperature,
  CASE WHEN r.temperatura_ponto_orvalho_c = -9999 THEN NULL ELSE r.temperatura_ponto_orvalho_c END AS Dew_Point,
  CASE WHEN r.temperatura_max_hora_ant_c = -9999 THEN NULL ELSE r.temperatura_max_hora_ant_c END AS Temperature_Max,
  CASE WHEN r.temperatura_min_hora_ant_c = -9999 THEN NULL ELSE r.temperatura_min_hora_ant_c END AS Temperature_Min,
  CASE WHEN r.temperatura_orvalho_max_hora_ant_c = -9999 THEN NULL ELSE r.temperatura_orvalho_max_hora_ant_c END AS Dew_Point_Max,
  CASE WHEN r.temperatura_orvalho_min_hora_ant_c = -9999 THEN NULL ELSE r.temperatura_orvalho_min_hora_ant_c END AS Dew_Point_Min,
  CASE WHEN r.umidade_rel_max_hora_ant_pct = -9999 THEN NULL ELSE r.umidade_rel_max_hora_ant_pct END AS Humidity_Max,
  CASE WHEN r.umidade_rel_min_hora_ant_pct = -9999 THEN NULL ELSE r.umidade_rel_min_hora_ant_pct END AS Humidity_Min,
  CASE WHEN r.umidade_relativa_ar_horaria_pct = -9999 THEN NULL ELSE r.umidade_relativa_ar_horaria_pct END AS Humidity,
  CASE WHEN r.vento_direcao_horaria_graus = -9999 THEN NULL ELSE r.vento_direcao_horaria_graus END AS Wind_Direction,
  CASE WHEN r.vento_rajada_maxima_m_s = -9999 THEN NULL ELSE r.vento_rajada_maxima_m_s END AS Wind_Gust,
  CASE WHEN r.vento_velocidade_horaria_m_s = -9999 THEN NULL ELSE r.vento_velocidade_horaria_m_s END AS Wind_Speed
FROM versions r
WHERE n_versions = 1
