WITH locs AS (
  SELECT locationText AS location_text, count(*) AS incidents FROM hab_incidents
  WHERE locationText IS NOT NULL GROUP BY locationText
)
SELECT * FROM locs
