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
      FROM c WHERE reason IS NULL), w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bid_id ORDER BY batch_id DESC, line_no DESC) AS rn FROM v) WHERE rn = 1),
j AS (SELECT w.*, b.bid_id IS NOT NULL AS ex,
  ((w.bidder_id IS DISTINCT FROM b.bidder_id)::INT + (w.auction IS DISTINCT FROM b.auction)::INT
   + (w.merchandise IS DISTINCT FROM b.merchandise)::INT + (w.device IS DISTINCT FROM b.device)::INT
   + (w.time IS DISTINCT FROM b.time)::INT + (w.country IS DISTINCT FROM b.country)::INT
   + (w.ip IS DISTINCT FROM b.ip)::INT + (w.url IS DISTINCT FROM b.url)::INT) AS nd
  FROM w LEFT JOIN bids b ON w.bid_id = b.bid_id)
SELECT bid_id, CASE WHEN ex THEN 'update' ELSE 'insert' END AS change, upload_row_id, batch_id, line_no,
       (CASE WHEN ex THEN nd ELSE 8 END)::INT AS changed
FROM j WHERE NOT ex OR nd > 0
