WITH resolved AS (
  SELECT product_id,
         CASE min(CASE variable WHEN 'CHL' THEN 1 WHEN 'chl' THEN 2 WHEN 'chlor_a' THEN 3 END)
           WHEN 1 THEN 'CHL' WHEN 2 THEN 'chl' WHEN 3 THEN 'chlor_a' END AS variable
  FROM chl_tiles GROUP BY product_id
)
SELECT * FROM resolved
