WITH d AS (SELECT bidder_id, time - lag(time) OVER (PARTITION BY auction ORDER BY time, bidder_id, bid_id) AS delay FROM bids)
SELECT bidder_id, count_if(delay = 0)::BIGINT AS n_zero_bid_auc,
       count_if(delay > 0 AND delay < 212125464)::BIGINT AS n_four_bid_auc,
       count_if(delay > 0 AND delay < 424250928)::BIGINT AS n_eight_bid_auc
FROM d GROUP BY bidder_id
