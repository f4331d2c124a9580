-- Latest status of every named step of every run, and the run's current step.
WITH ev AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, type, step FROM run_log),
marked AS (
  SELECT *,
         type IN ('TaskStateEntered', 'ParallelStateEntered') AS is_entered,
         type IN ('TaskStateExited', 'ParallelStateExited') AS is_exited,
         type IN ('TaskFailed', 'ExecutionFailed') AS is_failed,
         max(CASE WHEN type IN ('TaskStateEntered', 'ParallelStateEntered') THEN seq END)
           OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_entered_seq
  FROM ev
),
with_current AS (
  SELECT m.*, e.step AS current_at
  FROM marked m LEFT JOIN ev e ON e.run_id = m.run_id AND e.seq = m.last_entered_seq
),
touches AS (
  SELECT run_id, seq,
         CASE WHEN is_entered OR is_exited THEN step WHEN is_failed THEN current_at END AS target,
         CASE WHEN is_entered THEN 'running' WHEN is_exited THEN 'success' WHEN is_failed THEN 'failed' END AS status
  FROM with_current
),
named AS (
  SELECT DISTINCT run_id, step FROM ev
  WHERE step IS NOT NULL AND type IN ('TaskStateEntered', 'ParallelStateEntered', 'TaskStateExited', 'ParallelStateExited')
),
latest AS (
  SELECT run_id, target AS step, arg_max(status, seq) AS status
  FROM touches WHERE target IS NOT NULL AND status IS NOT NULL GROUP BY run_id, target
),
cur AS (
  SELECT run_id, arg_max_null(step, seq) AS current_step FROM (
    SELECT run_id, seq, step FROM ev WHERE type IN ('TaskStateEntered', 'ParallelStateEntered')) GROUP BY run_id
)
SELECT n.run_id, n.step, l.status, c.current_step
FROM named n JOIN latest l ON n.run_id = l.run_id AND n.step = l.step
LEFT JOIN cur c ON n.run_id = c.run_id
