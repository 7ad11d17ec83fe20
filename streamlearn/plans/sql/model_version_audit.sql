-- Per run: versions, committed, incomplete, replayed, empty committed, newest committed.
WITH v AS (
    SELECT *, last_batch = lag(last_batch) OVER (PARTITION BY run_id ORDER BY version) AS replayed,
           version_id IN (SELECT version_id FROM model_weights) AS has_weights
    FROM model_versions
)
SELECT run_id, first(model) AS model, count(*) AS n_versions,
       count(*) FILTER (WHERE committed_at IS NOT NULL) AS n_committed,
       count(*) FILTER (WHERE committed_at IS NULL) AS n_incomplete,
       count(*) FILTER (WHERE replayed) AS n_replayed,
       count(*) FILTER (WHERE committed_at IS NOT NULL AND NOT has_weights) AS n_empty_committed,
       max(version) FILTER (WHERE committed_at IS NOT NULL) AS newest_committed
FROM v GROUP BY run_id
