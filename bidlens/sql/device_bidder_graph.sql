WITH u AS (SELECT DISTINCT ip, bidder_id FROM network_bids WHERE ip <> ''),
p AS (SELECT a.bidder_id AS bidder_a, b.bidder_id AS bidder_b, list(ip ORDER BY ip) AS ips
      FROM u AS a JOIN u AS b USING (ip) WHERE a.bidder_id < b.bidder_id GROUP BY 1, 2),
d AS (SELECT bidder_id, list(DISTINCT device) AS owned FROM network_bids WHERE device <> '' GROUP BY 1)
SELECT bidder_a, bidder_b, ips, list_sort(list_intersect(coalesce(x.owned, []), coalesce(y.owned, []))) AS devices
FROM p LEFT JOIN d AS x ON x.bidder_id = bidder_a LEFT JOIN d AS y ON y.bidder_id = bidder_b
