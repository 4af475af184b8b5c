SELECT bid_id, bidder_id, auction, merchandise, device, time, country, ip, url FROM bids
