WITH a AS (SELECT auction, max(time) AS max_time, count(*) AS bid_count FROM bids GROUP BY auction),
t AS (SELECT *, CASE WHEN max_time < 9649431581247200 THEN 1
                     WHEN max_time > 9690000000000000 AND max_time < 9709431581247200 THEN 2
                     WHEN max_time > 9750000000000000 AND max_time < 9769431581247200 THEN 3 END AS close_window FROM a),
w AS (SELECT unnest([1, 2, 3]) AS close_window)
SELECT w.close_window, count(t.auction) AS auctions, count_if(t.bid_count > 500)::BIGINT AS closed,
       coalesce(sum(t.bid_count) FILTER (WHERE t.bid_count > 500), 0)::BIGINT AS closed_bids
FROM w LEFT JOIN t USING (close_window) GROUP BY w.close_window
