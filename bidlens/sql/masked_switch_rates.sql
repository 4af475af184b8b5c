WITH f AS (
  SELECT bidder_id, time - lag(time) OVER w AS gap,
         (auction <> lag(auction) OVER w)::INT AS a, (device <> lag(device) OVER w)::INT AS d,
         (country <> lag(country) OVER w)::INT AS c, (ip <> lag(ip) OVER w)::INT AS i
  FROM bids WINDOW w AS (PARTITION BY bidder_id ORDER BY time, bid_id)),
s AS (SELECT bidder_id, count(*) AS bc, count_if(gap < 50000000000000) AS n,
  count_if(gap < 50000000000000 AND a IS NULL) AS na, sum(a) FILTER (WHERE gap < 50000000000000) AS sa,
  count_if(gap < 50000000000000 AND d IS NULL) AS nd, sum(d) FILTER (WHERE gap < 50000000000000) AS sd,
  count_if(gap < 50000000000000 AND c IS NULL) AS nc, sum(c) FILTER (WHERE gap < 50000000000000) AS sc,
  count_if(gap < 50000000000000 AND i IS NULL) AS ni, sum(i) FILTER (WHERE gap < 50000000000000) AS si
  FROM f GROUP BY bidder_id),
r AS (SELECT bidder_id, bc,
  CASE WHEN n = 0 OR na > 0 THEN 0.0 ELSE sa / n END AS sw_auc,
  CASE WHEN n = 0 OR nd > 0 THEN 0.0 ELSE sd / n END AS sw_dev,
  CASE WHEN n = 0 OR nc > 0 THEN 0.0 ELSE sc / n END AS sw_country,
  CASE WHEN n = 0 OR ni > 0 THEN 0.0 ELSE si / n END AS sw_ip FROM s)
SELECT bidder_id, CASE WHEN bc < 10 THEN 0.0 ELSE sw_auc END AS sw_auc,
       CASE WHEN bc < 10 THEN 0.0 ELSE sw_dev END AS sw_dev,
       CASE WHEN bc < 10 THEN 0.0 ELSE sw_country END AS sw_country,
       CASE WHEN bc < 10 THEN 0.0 ELSE sw_ip END AS sw_ip FROM r
