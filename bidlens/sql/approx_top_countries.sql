SELECT country, share, row_number() OVER (ORDER BY share DESC, country)::INT AS rank FROM (
  SELECT country, count(*) / (SELECT count(*) FROM bids) AS share FROM bids WHERE country IS NOT NULL
  GROUP BY country ORDER BY share DESC, country LIMIT 5)
