WITH e AS (
  SELECT obs_seq, bloom_probability, risk_level, bloom_label,
         least(0.95e0, greatest(0.05e0, (chlorophyll_a - 5e0) / 15e0)) AS expected_probability,
         CAST(chlorophyll_a > 10e0 AS INTEGER) AS expected_label
  FROM bloom_measurements WHERE chlorophyll_a IS NOT NULL AND NOT isnan(chlorophyll_a)
), c AS (
  SELECT obs_seq, expected_probability, CASE WHEN expected_probability > 0e0 AND expected_probability <= 0.3e0 THEN 'low' WHEN expected_probability > 0.3e0 AND expected_probability <= 0.6e0 THEN 'medium' WHEN expected_probability > 0.6e0 AND expected_probability <= 0.8e0 THEN 'high' WHEN expected_probability > 0.8e0 AND expected_probability <= 1e0 THEN 'critical' END AS expected_level, expected_label,
         coalesce(abs(bloom_probability - expected_probability) <= 1e-9, false) AS probability_ok,
         bloom_probability, risk_level, bloom_label
  FROM e
)
SELECT obs_seq, expected_probability, expected_level, expected_label,
       probability_ok AND NOT isnan(bloom_probability) AS probability_ok,
       coalesce(risk_level = expected_level, false) AS level_ok,
       coalesce(bloom_label = expected_label, false) AS label_ok
FROM c
WHERE NOT (probability_ok AND NOT isnan(bloom_probability) AND coalesce(risk_level = expected_level, false)
           AND coalesce(bloom_label = expected_label, false))
