WITH l AS (SELECT auction, bidder_id AS last_bidder FROM (SELECT auction, bidder_id,
             row_number() OVER (PARTITION BY auction ORDER BY time DESC, bidder_id, bid_id) AS rn FROM bids) WHERE rn = 1),
a AS (SELECT auction, count(*) AS bid_count, count(DISTINCT bidder_id) AS bidder_count, min(time) AS first_time,
             max(time) AS max_time FROM bids GROUP BY auction)
SELECT auction, bid_count, bidder_count, first_time, max_time AS last_time, last_bidder,
       coalesce(bid_count > 500 AND (max_time < 9649431581247200 OR (max_time > 9690000000000000 AND max_time < 9709431581247200) OR (max_time > 9750000000000000 AND max_time < 9769431581247200)), false) AS closed
FROM a JOIN l USING (auction)
