SELECT bid_id, bidder_id, time, prev_max - time AS lateness FROM (
  SELECT bid_id, bidder_id, time,
         max(time) OVER (ORDER BY bid_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM bids
) WHERE prev_max > time
