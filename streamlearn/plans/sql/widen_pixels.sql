-- Each flat image spread over 48 pixel columns next to its label.
WITH s AS (
    SELECT *, greatest(len(data), len(labels)) AS n FROM pixel_shards
)
SELECT shard_id, pos::INT AS pos,
       data[pos + 1][1] AS feature0,
       data[pos + 1][2] AS feature1,
       data[pos + 1][3] AS feature2,
       data[pos + 1][4] AS feature3,
       data[pos + 1][5] AS feature4,
       data[pos + 1][6] AS feature5,
       data[pos + 1][7] AS feature6,
       data[pos + 1][8] AS feature7,
       data[pos + 1][9] AS feature8,
       data[pos + 1][10] AS feature9,
       data[pos + 1][11] AS feature10,
       data[pos + 1][12] AS feature11,
       data[pos + 1][13] AS feature12,
       data[pos + 1][14] AS feature13,
       data[pos + 1][15] AS feature14,
       data[pos + 1][16] AS feature15,
       data[pos + 1][17] AS feature16,
       data[pos + 1][18] AS feature17,
       data[pos + 1][19] AS feature18,
       data[pos + 1][20] AS feature19,
       data[pos + 1][21] AS feature20,
       data[pos + 1][22] AS feature21,
       data[pos + 1][23] AS feature22,
       data[pos + 1][24] AS feature23,
       data[pos + 1][25] AS feature24,
       data[pos + 1][26] AS feature25,
       data[pos + 1][27] AS feature26,
       data[pos + 1][28] AS feature27,
       data[pos + 1][29] AS feature28,
       data[pos + 1][30] AS feature29,
       data[pos + 1][31] AS feature30,
       data[pos + 1][32] AS feature31,
       data[pos + 1][33] AS feature32,
       data[pos + 1][34] AS feature33,
       data[pos + 1][35] AS feature34,
       data[pos + 1][36] AS feature35,
       data[pos + 1][37] AS feature36,
       data[pos + 1][38] AS feature37,
       data[pos + 1][39] AS feature38,
       data[pos + 1][40] AS feature39,
       data[pos + 1][41] AS feature40,
       data[pos + 1][42] AS feature41,
       data[pos + 1][43] AS feature42,
       data[pos + 1][44] AS feature43,
       data[pos + 1][45] AS feature44,
       data[pos + 1][46] AS feature45,
       data[pos + 1][47] AS feature46,
       data[pos + 1][48] AS feature47,
       labels[pos + 1] AS label
FROM s, range(n) AS r(pos)
