SELECT obs_seq,
       CASE WHEN sst IS NULL OR isnan(sst) THEN round(14e0 + 2e0 * sqrt(-2e0 * ln(((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 1, 8) AS BIGINT) + 0.5e0) / 4294967296e0))) * cos(2e0 * pi() * ((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 9, 8) AS BIGINT) + 0.5e0) / 4294967296e0)), 6) ELSE sst END AS sst,
       CASE WHEN turbidity IS NULL OR isnan(turbidity) THEN round(3e0 + 1e0 * sqrt(-2e0 * ln(((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 1, 8) AS BIGINT) + 0.5e0) / 4294967296e0))) * sin(2e0 * pi() * ((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 9, 8) AS BIGINT) + 0.5e0) / 4294967296e0)), 6) ELSE turbidity END AS turbidity,
       CASE WHEN salinity IS NULL OR isnan(salinity) THEN round(34e0 + 1e0 * sqrt(-2e0 * ln(((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 17, 8) AS BIGINT) + 0.5e0) / 4294967296e0))) * cos(2e0 * pi() * ((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 25, 8) AS BIGINT) + 0.5e0) / 4294967296e0)), 6) ELSE salinity END AS salinity,
       (sst IS NULL OR isnan(sst) OR turbidity IS NULL OR isnan(turbidity) OR salinity IS NULL OR isnan(salinity)) AS covariates_synthetic
FROM bloom_measurements
