WITH g AS (SELECT bidder_id, time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time, bid_id) AS gap FROM bids)
SELECT bidder_id, count_if(gap = 0)::BIGINT AS n_zero_bid,
       count_if(gap > 0 AND gap < 212125464)::BIGINT AS n_four_bid,
       count_if(gap >= 212125464 AND gap < 424250928)::BIGINT AS n_eight_bid
FROM g GROUP BY bidder_id
