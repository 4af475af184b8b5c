WITH per AS (SELECT bidder_id, url, count(*) AS n FROM bids GROUP BY ALL)
SELECT bidder_id, sum(n)::BIGINT AS bid_count, count(*) AS urls,
       first(url ORDER BY n DESC, url ASC NULLS LAST) AS top_url,
       max(n) / sum(n) AS top_url_share
FROM per GROUP BY bidder_id
