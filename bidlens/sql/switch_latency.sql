WITH f AS (
  SELECT bidder_id, time - lag(time) OVER w AS gap,
         (auction <> lag(auction) OVER w)::INT AS a, (device <> lag(device) OVER w)::INT AS d,
         (country <> lag(country) OVER w)::INT AS c, (ip <> lag(ip) OVER w)::INT AS i
  FROM bids WINDOW w AS (PARTITION BY bidder_id ORDER BY time, bid_id)),
s AS (SELECT bidder_id, quantile_cont(gap, 0.5) AS med,
  quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND a = 1) AS ma,
  quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND d = 1) AS md,
  quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND c = 1) AS mc,
  quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND i = 1) AS mi
  FROM f GROUP BY bidder_id),
m AS (SELECT coalesce(median(med), 0) AS dflt FROM s)
SELECT bidder_id, coalesce(ma, dflt) AS med_sw_auc, coalesce(md, dflt) AS med_sw_dev,
       coalesce(mc, dflt) AS med_sw_country, coalesce(mi, dflt) AS med_sw_ip FROM s, m
