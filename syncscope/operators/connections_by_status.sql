SELECT COALESCE(lower(status), 'unknown') AS status, count(*) AS connections
FROM connections WHERE tombstone IS NOT TRUE GROUP BY 1
