WITH l AS (SELECT auction, bidder_id AS winner FROM (SELECT auction, bidder_id,
             row_number() OVER (PARTITION BY auction ORDER BY time DESC, bidder_id, bid_id) AS rn FROM bids) WHERE rn = 1)
SELECT b.bidder_id, b.auction, count(*) AS bids, min(time) AS first_time, max(time) AS last_time,
       coalesce(bool_or(b.bidder_id = l.winner), false) AS placed_last
FROM bids b LEFT JOIN l USING (auction) GROUP BY b.bidder_id, b.auction
