SELECT ip, count(DISTINCT bidder_id) AS bidders, count(*) AS bids, count(DISTINCT country) AS countries
FROM bids WHERE ip IS NOT NULL GROUP BY ip HAVING count(DISTINCT bidder_id) >= 2
