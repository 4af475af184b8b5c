SELECT * FROM (
  SELECT bid_id, bidder_id, time - lag(time) OVER w AS gap,
         (auction <> lag(auction) OVER w)::INT AS sw_auc, (device <> lag(device) OVER w)::INT AS sw_dev,
         (country <> lag(country) OVER w)::INT AS sw_country, (ip <> lag(ip) OVER w)::INT AS sw_ip
  FROM bids WINDOW w AS (PARTITION BY bidder_id ORDER BY time, bid_id)
) WHERE gap IS NOT NULL
