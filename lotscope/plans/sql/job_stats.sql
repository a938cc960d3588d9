WITH balanced AS (
  SELECT *, sum(CASE kind WHEN 'start' THEN 1 ELSE -1 END) OVER sofar AS balance
  FROM job_events WHERE kind IN ('start', 'complete')
  WINDOW sofar AS (PARTITION BY run_id, job_type ORDER BY ts, seq, kind ROWS UNBOUNDED PRECEDING)
),
-- a completion at a new low below zero found no start waiting
lows AS (
  SELECT *, least(0, coalesce(min(balance) OVER (PARTITION BY run_id, job_type ORDER BY ts, seq, kind
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low
  FROM balanced
),
e AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, job_type, kind ORDER BY ts, seq) AS n
  FROM lows WHERE kind = 'start' OR balance >= low
),
paired AS (
  SELECT c.run_id, c.job_type, sum(epoch_us(c.ts) - epoch_us(s.ts)) / 1000000.0 AS total
  FROM e c JOIN e s ON c.run_id = s.run_id AND c.job_type = s.job_type AND c.n = s.n
   AND c.kind = 'complete' AND s.kind = 'start'
  GROUP BY c.run_id, c.job_type
),
counts AS (
  SELECT run_id, job_type, count(*) FILTER (WHERE kind = 'start') AS created,
         count(*) FILTER (WHERE kind = 'complete') AS completed
  FROM job_events GROUP BY run_id, job_type
),
stats AS (
  SELECT c.run_id, c.job_type, c.created, c.completed,
         CASE WHEN c.completed > 0 THEN coalesce(p.total, 0) / c.completed ELSE 0.0 END AS avg_time
  FROM counts c LEFT JOIN paired p ON c.run_id = p.run_id AND c.job_type = p.job_type
)
SELECT run_id, job_type, created, completed, avg_time, (created - completed) * avg_time AS eta,
       CASE WHEN (created - completed) * avg_time > 0
            THEN printf('%dm %ds', CAST(floor(floor((created - completed) * avg_time) / 60) AS BIGINT),
                        CAST(floor((created - completed) * avg_time) AS BIGINT) % 60)
            ELSE '--' END AS eta_label
FROM stats
