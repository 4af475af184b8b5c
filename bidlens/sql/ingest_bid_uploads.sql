WITH n AS (SELECT upload_row_id, batch_id, line_no,
  nullif(bid_id, 'NA') AS bid_id, nullif(bidder_id, 'NA') AS bidder_id, nullif(auction, 'NA') AS auction,
  nullif(merchandise, 'NA') AS merchandise, nullif(device, 'NA') AS device, nullif(time, 'NA') AS time,
  nullif(country, 'NA') AS country, nullif(ip, 'NA') AS ip, nullif(url, 'NA') AS url FROM bid_uploads),
c AS (SELECT *, CASE WHEN NOT coalesce(regexp_full_match(bid_id, '\s*[0-9]{1,18}\s*'), false) THEN 'bad_bid_id'
                     WHEN NOT coalesce(regexp_full_match(time, '\s*[0-9]{1,18}\s*'), false) THEN 'bad_time'
                     WHEN bidder_id IS NULL OR regexp_full_match(bidder_id, '\s*') THEN 'missing_bidder'
                     WHEN auction IS NULL OR regexp_full_match(auction, '\s*') THEN 'missing_auction' END AS reason FROM n),
v AS (SELECT upload_row_id, batch_id, line_no, regexp_extract(bid_id, '[0-9]{1,18}')::BIGINT AS bid_id, bidder_id, auction,
             merchandise, device, regexp_extract(time, '[0-9]{1,18}')::BIGINT AS time, country, ip, url
      FROM c WHERE reason IS NULL)
SELECT * FROM v
