-- Entry and exit time and whole seconds of every entered step of every run.
WITH ev AS (SELECT DISTINCT ON (run_id, seq) * FROM run_log)
SELECT run_id, step,
       min(event_time) FILTER (WHERE type IN ('TaskStateEntered', 'ParallelStateEntered')) AS entered_at,
       max(event_time) FILTER (WHERE type IN ('TaskStateExited', 'ParallelStateExited')) AS exited_at,
       CAST(trunc(epoch(max(event_time) FILTER (WHERE type IN ('TaskStateExited', 'ParallelStateExited')))
                  - epoch(min(event_time) FILTER (WHERE type IN ('TaskStateEntered', 'ParallelStateEntered')))) AS BIGINT) AS seconds
FROM ev
WHERE step IS NOT NULL
GROUP BY run_id, step
HAVING count(*) FILTER (WHERE type IN ('TaskStateEntered', 'ParallelStateEntered')) > 0
