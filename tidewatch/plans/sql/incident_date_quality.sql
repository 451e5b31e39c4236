WITH c AS (
  SELECT trim(initialDate) AS t, CASE WHEN trim(initialDate) IS NULL OR trim(initialDate) = '' THEN NULL
              WHEN regexp_full_match(trim(initialDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(initialDate), '%Y-%m-%d')
              WHEN regexp_full_match(trim(initialDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(trim(initialDate), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(initialDate), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(initialDate), '%d/%m/%Y')
              WHEN regexp_full_match(trim(initialDate), '\d{4}') THEN try_strptime(trim(initialDate), '%Y') END AS d FROM hab_incidents
)
SELECT CASE WHEN t IS NULL OR t = '' THEN 'missing'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') AND d IS NOT NULL THEN 'iso_date'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') AND d IS NOT NULL THEN 'iso_datetime'
            WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') AND d IS NOT NULL THEN 'day_month_year'
            WHEN regexp_full_match(t, '\d{4}') AND d IS NOT NULL THEN 'year'
            ELSE 'invalid' END AS date_form,
       count(*) AS "rows"
FROM c GROUP BY 1
