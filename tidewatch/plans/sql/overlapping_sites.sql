SELECT a.site_id AS site_a, b.site_id AS site_b,
       sqrt((a.site_lat - b.site_lat) * (a.site_lat - b.site_lat) + (a.site_lon - b.site_lon) * (a.site_lon - b.site_lon)) AS distance
FROM monitoring_sites a JOIN monitoring_sites b ON a.site_ord < b.site_ord
WHERE sqrt((a.site_lat - b.site_lat) * (a.site_lat - b.site_lat) + (a.site_lon - b.site_lon) * (a.site_lon - b.site_lon)) < 1e0
