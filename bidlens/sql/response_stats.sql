WITH d AS (SELECT bidder_id, time - lag(time) OVER (PARTITION BY auction ORDER BY time, bidder_id, bid_id) AS delay FROM bids),
s AS (SELECT bidder_id, min(delay)::DOUBLE AS mn, quantile_cont(delay, 0.5) AS md, var_samp(delay) AS vr
      FROM d GROUP BY bidder_id),
m AS (SELECT median(mn) AS a, median(md) AS b, median(vr) AS c FROM s)
SELECT bidder_id, coalesce(mn, a, 0) AS min_time_diff_auc, coalesce(md, b, 0) AS med_time_diff_auc,
       coalesce(vr, c, 0) AS var_time_diff_auc FROM s, m
