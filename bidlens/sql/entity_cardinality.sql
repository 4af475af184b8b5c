SELECT bidder_id,
       count(DISTINCT ip) + max((ip IS NULL)::INT) AS ip_count,
       count(DISTINCT device) + max((device IS NULL)::INT) AS dev_count,
       count(DISTINCT auction) + max((auction IS NULL)::INT) AS auc_count,
       count(DISTINCT country) + max((country IS NULL)::INT) AS cou_count,
       count(DISTINCT url) + max((url IS NULL)::INT) AS url_count,
       count(*) AS bid_count
FROM bids GROUP BY bidder_id
