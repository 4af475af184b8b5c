SELECT auction, bid_id, bidder_id, time FROM (
  SELECT auction, bid_id, bidder_id, time,
         row_number() OVER (PARTITION BY auction ORDER BY time DESC, bidder_id, bid_id) AS rn FROM bids
) WHERE rn = 1
