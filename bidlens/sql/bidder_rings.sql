WITH RECURSIVE u AS (SELECT DISTINCT ip, device, bidder_id FROM network_bids WHERE ip <> '' AND device <> ''),
e AS (SELECT DISTINCT x.bidder_id AS a, y.bidder_id AS b FROM u AS x JOIN u AS y USING (ip, device) WHERE x.bidder_id <> y.bidder_id),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
m AS (SELECT a AS bidder_id, min(b) AS ring FROM r GROUP BY a)
SELECT bidder_id, ring, count(*) OVER (PARTITION BY ring) AS bidders,
       count(*) FILTER (bidder_id IN (SELECT bidder_id FROM train_bidders WHERE outcome = 1)) OVER (PARTITION BY ring) AS known_bots
FROM m
