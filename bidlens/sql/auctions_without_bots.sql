WITH b AS (SELECT *, bidder_id IN (SELECT bidder_id FROM train_bidders WHERE outcome = 1) AS bot FROM bids),
a AS (SELECT auction, count(*) AS bids, count(*) FILTER (bot) AS bot_bids, max(time) AS m FROM b GROUP BY auction),
l AS (SELECT auction, bidder_id FROM b QUALIFY row_number() OVER (PARTITION BY auction ORDER BY b.time DESC, bidder_id) = 1),
o AS (SELECT auction, bidder_id FROM b WHERE NOT bot QUALIFY row_number() OVER (PARTITION BY auction ORDER BY b.time DESC, bidder_id) = 1)
SELECT auction, bids, bot_bids,
       coalesce(bids > 500 AND (m < 9649431581247200 OR (m > 9690000000000000 AND m < 9709431581247200) OR (m > 9750000000000000 AND m < 9769431581247200)), false) AS closed,
       l.bidder_id AS last_bidder, o.bidder_id AS last_other_bidder
FROM a JOIN l USING (auction) LEFT JOIN o USING (auction)
