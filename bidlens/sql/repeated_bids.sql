SELECT min(bid_id) AS first_bid_id, bidder_id, auction, time, count(*) AS copies
FROM bids GROUP BY bidder_id, auction, merchandise, device, time, country, ip, url HAVING count(*) >= 2
