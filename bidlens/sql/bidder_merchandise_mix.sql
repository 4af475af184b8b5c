WITH per AS (SELECT bidder_id, merchandise, count(*) AS n FROM bids GROUP BY ALL)
SELECT bidder_id, sum(n)::BIGINT AS bid_count, count(merchandise) AS categories,
       first(merchandise ORDER BY n DESC, merchandise) FILTER (WHERE merchandise IS NOT NULL) AS main_merchandise,
       max(n) FILTER (WHERE merchandise IS NOT NULL) / sum(n) AS main_share
FROM per GROUP BY bidder_id
