-- The dates on which the routine runs missed late events.
SELECT event_ts::DATE AS event_date,
    count(*) FILTER (_batch_day <= CASE event_ts::DATE - DATE '2026-06-30'
        WHEN 60 THEN 60 WHEN 59 THEN 60 WHEN 58 THEN 59 WHEN 57 THEN 57 WHEN 56 THEN 57
        ELSE 56 END) AS stored_rows,
    count(*) AS source_rows
FROM raw_events WHERE event_ts >= '2026-07-01' AND event_ts < '2026-08-30'
GROUP BY 1 HAVING stored_rows <> source_rows
