SELECT device, count(DISTINCT bidder_id) AS bidders, count(*) AS bids, count(DISTINCT auction) AS auctions
FROM bids WHERE device IS NOT NULL GROUP BY device HAVING count(DISTINCT bidder_id) >= 2
