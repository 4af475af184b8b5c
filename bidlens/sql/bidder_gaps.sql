SELECT bid_id, bidder_id, time, time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time, bid_id) AS gap
FROM bids
