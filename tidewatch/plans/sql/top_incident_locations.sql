WITH locs AS (
  SELECT locationText AS location_text, count(*) AS incidents FROM hab_incidents
  WHERE locationText IS NOT NULL GROUP BY locationText
)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, location_text) AS INTEGER) AS rank, location_text, incidents
FROM locs ORDER BY incidents DESC, location_text LIMIT 20
