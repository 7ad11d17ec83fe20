-- Newest committed version per model and its number of weight rows.
WITH latest AS (
    SELECT model, arg_max(version_id, (committed_at, version_id)) AS version_id
    FROM model_versions WHERE committed_at IS NOT NULL GROUP BY model
)
SELECT v.model, v.version_id, v.run_id, v.version, v.last_batch,
       (SELECT count(*) FROM model_weights w WHERE w.version_id = v.version_id) AS n_weights
FROM model_versions v JOIN latest USING (model, version_id)
