-- Elapsed wall time of each load run, with labels.
WITH r AS (
    SELECT run_id, min(start_ts) AS run_start, max(load_ts) AS run_end FROM load_history GROUP BY run_id
), s AS (
    SELECT *, CAST(epoch(date_trunc('second', run_end)) - epoch(date_trunc('second', run_start)) AS BIGINT) AS secs FROM r
)
SELECT run_id, run_start, run_end, secs AS total_run_time_seconds,
       CASE WHEN secs >= 3600 THEN printf('%d:%02d hours', secs // 3600, (secs % 3600) // 60)
            ELSE printf('%d:%02d minutes', secs // 60, secs % 60) END AS duration_label,
       strftime(timezone('America/New_York', run_start AT TIME ZONE 'UTC'), '%I:%M %p %d %B') AS start_label
FROM s
