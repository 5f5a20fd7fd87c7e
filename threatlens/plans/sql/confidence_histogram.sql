SELECT bin::INT AS bin, (bin - 1) / 30 AS lower_edge, bin / 30 AS upper_edge, count(id) AS n
FROM range(1, 31) AS bins(bin) LEFT JOIN classifications ON bin = least(floor(30 * prediction_confidence) + 1, 30)
GROUP BY bin
