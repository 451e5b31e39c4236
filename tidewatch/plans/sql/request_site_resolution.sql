WITH known AS (SELECT DISTINCT site_name FROM bloom_measurements WHERE site_name IS NOT NULL),
loose AS (SELECT lower(trim(site_name)) AS norm, min(site_name) AS suggestion FROM known GROUP BY 1)
SELECT r.request_id,
       CASE WHEN r.site IS NULL OR r.site = '' THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM known k WHERE k.site_name = r.site) THEN 'exact'
            WHEN l.suggestion IS NOT NULL THEN 'loose' ELSE 'unknown' END AS resolution,
       CASE WHEN r.site IS NULL OR r.site = '' OR EXISTS (SELECT 1 FROM known k WHERE k.site_name = r.site) THEN NULL
            ELSE l.suggestion END AS suggestion
FROM risk_requests r LEFT JOIN loose l ON lower(trim(r.site)) = l.norm
