SELECT country, count(*) AS bids, count(*) / (SELECT count(*) FROM bids) AS share FROM bids GROUP BY country
