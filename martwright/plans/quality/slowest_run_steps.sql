-- The fifteen steps with the most total time.
WITH timed AS (
    SELECT *, try_cast(execution_seconds AS DECIMAL(28,3)) AS seconds FROM run_results
),
steps AS (
    SELECT node_name, count(*) AS runs,
        count(*) FILTER (status IN ('error', 'fail')) AS failed_runs,
        sum(seconds) AS total_seconds, max(seconds) AS max_seconds
    FROM timed WHERE seconds IS NOT NULL GROUP BY node_name
)
SELECT *, (row_number() OVER (ORDER BY total_seconds DESC, node_name))::INT AS sort_position
FROM steps QUALIFY sort_position <= 15
