WITH g AS (SELECT bidder_id, time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time, bid_id) AS gap FROM bids),
s AS (SELECT bidder_id, count(*) AS bc, stddev_samp(gap) AS sd, count_if(gap = 0) AS z,
             count_if(gap > 0 AND gap < 212125464) AS f4, count_if(gap >= 212125464 AND gap < 424250928) AS f8
      FROM g GROUP BY bidder_id),
m AS (SELECT median(sd) AS msd FROM s)
SELECT bidder_id,
       CASE WHEN bc < 10 THEN 0.0 ELSE coalesce(sd, m.msd, 0) END AS sd_time_diff,
       (CASE WHEN bc < 10 THEN 0 ELSE z END)::BIGINT AS n_zero_bid,
       (CASE WHEN bc < 10 THEN 0 ELSE f4 END)::BIGINT AS n_four_bid,
       (CASE WHEN bc < 10 THEN 0 ELSE f8 END)::BIGINT AS n_eight_bid
FROM s, m
