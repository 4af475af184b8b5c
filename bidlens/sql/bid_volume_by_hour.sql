SELECT (time // 189472917600) AS hour, count(*) AS bids, count(DISTINCT bidder_id) AS bidders,
       count(DISTINCT auction) AS auctions,
       (CASE WHEN min(time) < 9680000000000000 THEN 1 WHEN min(time) > 9680000000000000 AND min(time) < 9740000000000000 THEN 2
             WHEN min(time) > 9740000000000000 THEN 3 END)::INT AS period
FROM bids GROUP BY (time // 189472917600)
