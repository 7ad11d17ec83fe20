-- One row per image position of every flat image shard.
WITH s AS (
    SELECT *, greatest(len(data), len(labels)) AS n FROM pixel_shards
)
SELECT shard_id, pos::INT AS pos, split, shard_no, data[pos + 1] AS image, labels[pos + 1] AS label
FROM s, range(n) AS r(pos)
