SELECT bid_id, bidder_id, time, (CASE WHEN time < 9680000000000000 THEN 1 WHEN time > 9680000000000000 AND time < 9740000000000000 THEN 2 WHEN time > 9740000000000000 THEN 3 END)::INT AS period FROM bids
