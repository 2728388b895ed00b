-- Every id's state after every run under each policy; a version is a stretch of one state.
WITH runs AS (
    SELECT day, (DATE '2026-07-01' + day)::TIMESTAMP AS run_at FROM unnest([20, 40, 63]) days(day)
),
seen AS (
    SELECT * FROM customer_syncs JOIN runs ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1 AND NOT _deleted
),
states AS (
    SELECT policy, id, runs.run_at,
        arg_max(struct_pack(address, city,
            is_deleted := seen.day < runs.day AND policy <> 'ignore'), seen.day) AS state
    FROM seen JOIN runs ON seen.day <= runs.day,
        unnest(['ignore', 'invalidate', 'new_record']) policies(policy)
    GROUP BY policy, id, runs.run_at
),
opened AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy, id ORDER BY run_at)
),
versions AS (
    SELECT policy, id, state.*, run_at AS valid_from,
        lead(run_at) OVER (PARTITION BY policy, id ORDER BY run_at) AS valid_to
    FROM opened
)
FROM versions WHERE policy = 'new_record' OR NOT is_deleted
