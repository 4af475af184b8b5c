SELECT DISTINCT bidder_id, 0.0::DOUBLE AS prediction FROM test_bidders
WHERE bidder_id IS NOT NULL AND bidder_id NOT IN (SELECT bidder_id FROM bids)
