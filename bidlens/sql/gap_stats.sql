WITH g AS (SELECT bidder_id, time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time, bid_id) AS gap FROM bids),
s AS (SELECT bidder_id, max(gap)::DOUBLE AS max_time_diff, quantile_cont(gap, 0.75) AS q3_time_diff,
             quantile_cont(gap, 0.25) AS q1_time_diff, quantile_cont(gap, 0.5) AS med_time_diff,
             stddev_samp(gap) AS sd_time_diff
      FROM g GROUP BY bidder_id),
m AS (SELECT median(max_time_diff) a, median(q3_time_diff) b, median(q1_time_diff) c, median(med_time_diff) d,
             median(sd_time_diff) e FROM s)
SELECT bidder_id, coalesce(max_time_diff, m.a, 0) AS max_time_diff, coalesce(q3_time_diff, m.b, 0) AS q3_time_diff,
       coalesce(q1_time_diff, m.c, 0) AS q1_time_diff, coalesce(med_time_diff, m.d, 0) AS med_time_diff,
       coalesce(sd_time_diff, m.e, 0) AS sd_time_diff
FROM s, m
