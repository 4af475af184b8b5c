SELECT auction, max_time, bid_count FROM (
  SELECT auction, max(time) AS max_time, count(*) AS bid_count FROM bids GROUP BY auction
) WHERE bid_count > 500 AND (max_time < 9649431581247200 OR (max_time > 9690000000000000 AND max_time < 9709431581247200) OR (max_time > 9750000000000000 AND max_time < 9769431581247200))
