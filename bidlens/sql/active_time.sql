WITH p AS (SELECT bidder_id, CASE WHEN time < 9680000000000000 THEN 1 WHEN time > 9680000000000000 AND time < 9740000000000000 THEN 2 WHEN time > 9740000000000000 THEN 3 END AS period, time FROM bids),
s AS (SELECT bidder_id, period, max(time) - min(time) AS span FROM p WHERE period IS NOT NULL GROUP BY 1, 2)
SELECT k.bidder_id, coalesce(sum(s.span), 0)::BIGINT AS tottime
FROM (SELECT DISTINCT bidder_id FROM bids) k LEFT JOIN s USING (bidder_id) GROUP BY k.bidder_id
