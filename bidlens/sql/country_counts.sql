SELECT bidder_id, count_if(country = 'ng')::BIGINT AS n_ng, count_if(country = 'tr')::BIGINT AS n_tr,
       count_if(country = 'us')::BIGINT AS n_us, count_if(country = 'id')::BIGINT AS n_id,
       count_if(country = 'in')::BIGINT AS n_in,
       count_if(country IS NULL OR country NOT IN ('ng', 'tr', 'us', 'id', 'in'))::BIGINT AS n_other
FROM bids GROUP BY bidder_id
