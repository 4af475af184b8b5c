-- one hour of the log clock is 52631366 * 3600 = 189472917600 ticks
WITH s AS (SELECT auction, count(*) AS bids, min(time) AS first_time, max(time) AS last_time FROM bids GROUP BY auction)
SELECT s.auction, s.bids, s.first_time, s.last_time,
       (s.last_time - s.first_time) / 189472917600.0 AS active_hours,
       CASE WHEN s.last_time > s.first_time THEN s.bids / ((s.last_time - s.first_time) / 189472917600.0) END AS bids_per_hour,
       count_if(b.time > s.last_time - 189472917600) / s.bids AS last_hour_share
FROM s JOIN bids b USING (auction)
GROUP BY s.auction, s.bids, s.first_time, s.last_time
