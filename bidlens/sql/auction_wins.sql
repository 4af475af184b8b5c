WITH l AS (SELECT auction, bidder_id FROM (SELECT auction, bidder_id,
             row_number() OVER (PARTITION BY auction ORDER BY time DESC, bidder_id, bid_id) AS rn FROM bids) WHERE rn = 1),
a AS (SELECT auction, max(time) AS max_time, count(*) AS bid_count FROM bids GROUP BY auction),
w AS (SELECT l.bidder_id, count(*) AS win_count FROM l JOIN a USING (auction) WHERE bid_count > 500 AND (max_time < 9649431581247200 OR (max_time > 9690000000000000 AND max_time < 9709431581247200) OR (max_time > 9750000000000000 AND max_time < 9769431581247200)) GROUP BY 1),
b AS (SELECT bidder_id, count(*) AS bid_count FROM bids GROUP BY 1)
SELECT b.bidder_id, coalesce(w.win_count, 0)::BIGINT AS win_count, coalesce(w.win_count, 0) / b.bid_count AS win_density_bids
FROM b LEFT JOIN w USING (bidder_id)
