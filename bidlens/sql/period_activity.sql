SELECT bidder_id, period, count(*) AS bids, min(time) AS first_time, max(time) AS last_time,
       max(time) - min(time) AS span
FROM (SELECT bidder_id, time, CASE WHEN time < 9680000000000000 THEN 1 WHEN time > 9680000000000000 AND time < 9740000000000000 THEN 2 WHEN time > 9740000000000000 THEN 3 END AS period FROM bids) WHERE period IS NOT NULL
GROUP BY bidder_id, period
