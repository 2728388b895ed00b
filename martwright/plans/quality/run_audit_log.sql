-- One summary row per run.
SELECT invocation_id, min(target_name) AS target_name, min(command) AS command,
    min(started_at) AS started_at, max(finished_at) AS finished_at, count(*)::INT AS node_count,
    (count(*) FILTER (status IN ('success', 'pass', 'warn')))::INT AS ok_count,
    (count(*) FILTER (status IN ('error', 'fail')))::INT AS error_count
FROM run_results GROUP BY invocation_id
