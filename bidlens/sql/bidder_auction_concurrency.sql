-- one hour of the log clock is 52631366 * 3600 = 189472917600 ticks
WITH per AS (
  SELECT bidder_id, time // 189472917600 AS hour, count(DISTINCT auction) AS n FROM bids GROUP BY ALL)
SELECT bidder_id, max(n) AS max_auctions_per_hour, first(hour ORDER BY n DESC, hour) AS busiest_hour,
       count(*) AS active_hours
FROM per GROUP BY bidder_id
