-- One row per image position of every nested image shard.
WITH s AS (
    SELECT *, greatest(len(img), len(label)) AS n FROM sprite_shards
)
SELECT shard_id, pos::INT AS pos, split, shard_no, img[pos + 1] AS image, label[pos + 1] AS label
FROM s, range(n) AS r(pos)
