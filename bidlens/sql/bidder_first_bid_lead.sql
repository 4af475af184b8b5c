WITH f AS (SELECT auction, bidder_id, min(time) AS t FROM bids GROUP BY 1, 2),
r AS (SELECT *, t - min(t) OVER (PARTITION BY auction) AS delay,
             row_number() OVER (PARTITION BY auction ORDER BY t, bidder_id) = 1 AS opens FROM f)
SELECT bidder_id, count(*) AS auctions, count(*) FILTER (opens) AS opened,
       count(*) FILTER (opens) / count(*) AS open_share, median(delay) AS med_join_delay
FROM r GROUP BY bidder_id
