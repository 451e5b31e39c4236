SELECT site_name, risk_level, count(*) AS n FROM bloom_measurements GROUP BY site_name, risk_level
