SELECT instance, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS cycles,
       count(*) FILTER (WHERE ok) AS ok_cycles, (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS availability,
       avg(duration_seconds) AS mean_duration_seconds, max(duration_seconds) AS max_duration_seconds,
       count(*) FILTER (WHERE NOT ok AND duration_seconds >= 10) AS failed_timeouts
FROM cycles GROUP BY 1, 2
