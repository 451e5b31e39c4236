WITH inc AS (
  SELECT incident_id, locationText AS location_text,
         CASE WHEN trim(initialDate) IS NULL OR trim(initialDate) = '' THEN NULL
              WHEN regexp_full_match(trim(initialDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(initialDate), '%Y-%m-%d')
              WHEN regexp_full_match(trim(initialDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(trim(initialDate), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(initialDate), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(initialDate), '%d/%m/%Y')
              WHEN regexp_full_match(trim(initialDate), '\d{4}') THEN try_strptime(trim(initialDate), '%Y') END AS initial_date,
         country, syndrome, causative_genus, cells_per_litre, notes
  FROM hab_incidents
)
SELECT CAST(date_trunc('month', initial_date) AS DATE) AS month, syndrome, count(*) AS reports,
       count(DISTINCT location_text) AS locations
FROM inc WHERE initial_date IS NOT NULL GROUP BY 1, 2
