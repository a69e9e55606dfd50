"""DuckDB statements that state what the job-run replay jobs return."""


def _final_records(modes: tuple[str, ...], applied: str = "TRUE") -> str:
    in_list = ", ".join(f"'{m}'" for m in modes)
    return f"""
WITH a AS (
  SELECT DISTINCT ON (run_id, attempt) *, lower(trim(save_mode)) AS mode FROM job_runs
), e AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY target ORDER BY finished_at NULLS LAST, run_id) AS seq
  FROM a WHERE status = 'succeeded' AND mode IN ({in_list})
), every_ap AS (
  SELECT *, MAX(seq) OVER (PARTITION BY target) AS newest
  FROM e WHERE seq = 1 OR mode IN ('append', 'overwrite', 'publish')
), ap AS (
  SELECT * FROM every_ap WHERE {applied}
), rec AS (
  SELECT ap.target, r.part_key, r.record_key, r.payload, r.run_id, ap.seq, ap.mode
  FROM run_records r JOIN ap USING (run_id, attempt)
), resets AS (
  SELECT target, MAX(seq) AS reset FROM ap WHERE mode = 'overwrite' GROUP BY target
), pubs AS (
  SELECT target, part_key, MAX(seq) AS pub FROM rec WHERE mode = 'publish' GROUP BY target, part_key
)
SELECT rec.target, rec.part_key, rec.record_key, rec.payload, rec.run_id
FROM rec LEFT JOIN resets USING (target)
LEFT JOIN pubs ON pubs.target = rec.target AND pubs.part_key IS NOT DISTINCT FROM rec.part_key
WHERE (reset IS NULL OR seq >= reset) AND (pub IS NULL OR seq >= pub)
"""


_ALL = ("append", "overwrite", "error", "ignore", "publish")
REPLAY_OUTPUT_RUNS = _final_records(_ALL)
ROLLBACK_LAST_RUN = _final_records(_ALL, "seq < newest")
OUTPUT_CHANGES_SINCE = f"""
SELECT target, part_key, record_key, payload, SUM(old)::BIGINT AS n_old, SUM(1 - old)::BIGINT AS n_new
FROM (
  SELECT *, 1 AS old FROM ({_final_records(_ALL, "finished_at < TIMESTAMP '2026-04-15 00:00:00'")})
  UNION ALL SELECT *, 0 AS old FROM ({REPLAY_OUTPUT_RUNS})
)
GROUP BY target, part_key, record_key, payload HAVING SUM(old) <> SUM(1 - old)
"""
SAVE = (
    "SELECT target, run_id, part_key, record_key, payload FROM ("
    + _final_records(("append", "overwrite", "error", "ignore"))
    + ")"
)
PUBLISH = _final_records(("publish",))

ORPHANED_STAGING_RECORDS = """
SELECT j.run_id, j.attempt, j.target, COUNT(*) AS n_records,
       COUNT(DISTINCT COALESCE(r.part_key, chr(0))) AS n_partitions
FROM (SELECT DISTINCT run_id, attempt, target, status FROM job_runs) j
JOIN run_records r USING (run_id, attempt)
WHERE j.status IN ('failed', 'killed')
GROUP BY j.run_id, j.attempt, j.target
"""

_ORDERED = """
WITH a AS (
  SELECT DISTINCT ON (run_id, attempt) *, lower(trim(save_mode)) AS mode FROM job_runs
), e AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY target ORDER BY finished_at NULLS LAST, run_id) AS seq
  FROM a WHERE status = 'succeeded' AND mode IN ('append', 'overwrite', 'error', 'ignore', 'publish')
), ap AS (
  SELECT * FROM e WHERE seq = 1 OR mode IN ('append', 'overwrite', 'publish')
)
"""

RUN_OUTCOMES = (
    _ORDERED
    + """
, per_run AS (SELECT run_id, COUNT(DISTINCT attempt)::INTEGER AS n_attempts, MAX(attempt) AS final_attempt FROM a GROUP BY run_id),
recs AS (SELECT run_id, attempt, COUNT(*) AS n FROM run_records GROUP BY run_id, attempt)
SELECT p.run_id, p.n_attempts, p.final_attempt,
  CASE WHEN f.status <> 'succeeded' THEN 'not_committed'
       WHEN f.mode IS NULL OR f.mode NOT IN ('append', 'overwrite', 'error', 'ignore', 'publish') THEN 'bad_mode'
       WHEN f.mode = 'error' AND e.seq > 1 THEN 'rejected_exists'
       WHEN f.mode = 'ignore' AND e.seq > 1 THEN 'skipped_exists'
       ELSE 'applied' END AS outcome,
  COALESCE(recs.n, 0)::BIGINT AS n_records
FROM per_run p JOIN a f ON f.run_id = p.run_id AND f.attempt = p.final_attempt
LEFT JOIN e ON e.run_id = f.run_id AND e.attempt = f.attempt
LEFT JOIN recs ON recs.run_id = f.run_id AND recs.attempt = f.attempt
"""
)

TARGET_STATUS = f"""
WITH fin AS ({REPLAY_OUTPUT_RUNS}),
c AS (SELECT target, COUNT(*) AS n_records, COUNT(DISTINCT COALESCE(part_key, chr(0))) AS n_partitions FROM fin GROUP BY target),
s AS ({_ORDERED}
  , ow AS (SELECT target, MAX(seq) AS last_ow FROM ap WHERE mode = 'overwrite' GROUP BY target)
  SELECT ap.target, arg_max(ap.run_id, ap.seq) AS last_run_id,
         bool_or(ap.seq >= COALESCE(ow.last_ow, 0) AND COALESCE(ap.mark_success, TRUE)) AS marker
  FROM ap LEFT JOIN ow USING (target) GROUP BY ap.target),
t AS (SELECT DISTINCT target FROM job_runs)
SELECT t.target, s.last_run_id IS NOT NULL AS "exists", COALESCE(c.n_records, 0)::BIGINT AS n_records,
       COALESCE(c.n_partitions, 0)::BIGINT AS n_partitions, s.last_run_id, COALESCE(s.marker, FALSE) AS has_success_marker
FROM t LEFT JOIN s USING (target) LEFT JOIN c USING (target)
"""


RUNS_WITH_WIPED_STAGING = """
WITH a AS (
  SELECT DISTINCT ON (run_id, attempt) *, lower(trim(save_mode)) AS mode FROM job_runs
), wipes AS (
  SELECT target, started_at AS wiped_at, run_id, attempt FROM a WHERE mode IN ('append', 'overwrite')
  UNION ALL
  SELECT target, finished_at, run_id, attempt FROM a WHERE mode IN ('append', 'overwrite', 'publish')
)
SELECT a.run_id, a.attempt, a.target, COUNT(*)::BIGINT AS n_wipes, MAX(wiped_at) AS last_wiped_at,
       (SELECT COUNT(*) FROM run_records r WHERE r.run_id = a.run_id AND r.attempt = a.attempt)::BIGINT AS n_records
FROM a JOIN wipes w ON w.target = a.target AND w.wiped_at > a.started_at AND w.wiped_at < a.finished_at
 AND (w.run_id, w.attempt) <> (a.run_id, a.attempt)
WHERE a.status = 'succeeded' AND a.mode IN ('append', 'overwrite', 'publish')
GROUP BY a.run_id, a.attempt, a.target
"""
