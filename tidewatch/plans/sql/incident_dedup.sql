SELECT min(incident_id) AS first_incident_id, count(*) AS copies,
       list_sort(list(incident_id)) AS incident_ids
FROM hab_incidents
GROUP BY locationText, initialDate, country, syndrome, causative_genus, cells_per_litre, notes
HAVING count(*) >= 2
