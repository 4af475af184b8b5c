SELECT bid_id, auction, bidder_id,
       time - lag(time) OVER (PARTITION BY auction ORDER BY time, bidder_id, bid_id) AS delay
FROM bids
