SELECT count(*) AS rows, count(*) - count(DISTINCT bid_id) - max((bid_id IS NULL)::INT) AS repeated_bid_ids,
       count_if(bidder_id IS NULL OR auction IS NULL OR time IS NULL)::BIGINT AS null_keys,
       count_if(time IN (9680000000000000, 9740000000000000))::BIGINT AS on_cut,
       count_if(country IS NULL)::BIGINT AS null_country, count_if(country = '')::BIGINT AS empty_country,
       count_if(device IS NULL)::BIGINT AS null_device, count_if(ip IS NULL)::BIGINT AS null_ip,
       count_if(url IS NULL)::BIGINT AS null_url,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT bidder_id, auction, merchandise, device, time, country, ip, url FROM bids)) AS repeated_content
FROM bids
