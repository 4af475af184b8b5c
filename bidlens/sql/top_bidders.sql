SELECT bidder_id, bid_count, row_number() OVER (ORDER BY bid_count DESC, bidder_id)::INT AS rank FROM (
  SELECT bidder_id, count(*) AS bid_count FROM bids GROUP BY bidder_id ORDER BY bid_count DESC, bidder_id LIMIT 10)
