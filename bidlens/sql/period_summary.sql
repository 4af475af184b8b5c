SELECT period::INT AS period, count(*) AS bids, count(DISTINCT bidder_id) AS bidders, count(DISTINCT auction) AS auctions,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT *, CASE WHEN time < 9680000000000000 THEN 1 WHEN time > 9680000000000000 AND time < 9740000000000000 THEN 2
                     WHEN time > 9740000000000000 THEN 3 END AS period FROM bids)
WHERE period IS NOT NULL GROUP BY period
