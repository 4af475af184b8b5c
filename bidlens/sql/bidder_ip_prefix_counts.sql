SELECT bidder_id,
       count(DISTINCT ip) AS ips,
       count(DISTINCT array_to_string(string_split(ip, '.')[1:3], '.')) AS networks_24,
       count(DISTINCT array_to_string(string_split(ip, '.')[1:2], '.')) AS networks_16
FROM bids GROUP BY bidder_id
