SELECT min(obs_seq) AS first_obs_seq, max(obs_seq) AS last_obs_seq, count(*) AS copies
FROM bloom_measurements
GROUP BY "timestamp", latitude, longitude, chlorophyll_a, site_id, site_name, bloom_probability,
         risk_level, bloom_label, data_source, sst, turbidity, salinity
HAVING count(*) >= 2
