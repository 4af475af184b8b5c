SELECT 'bidder_id' AS "column", count(DISTINCT bidder_id) AS n_distinct FROM bids
UNION ALL SELECT 'auction', count(DISTINCT auction) FROM bids
UNION ALL SELECT 'merchandise', count(DISTINCT merchandise) FROM bids
UNION ALL SELECT 'device', count(DISTINCT device) FROM bids
UNION ALL SELECT 'time', count(DISTINCT time) FROM bids
UNION ALL SELECT 'country', count(DISTINCT country) FROM bids
UNION ALL SELECT 'ip', count(DISTINCT ip) FROM bids
UNION ALL SELECT 'url', count(DISTINCT url) FROM bids
