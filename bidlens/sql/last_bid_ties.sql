WITH m AS (SELECT auction, max(time) AS last_time FROM bids GROUP BY auction)
SELECT auction, last_time, count(DISTINCT bidder_id) AS tied_bidders, min(bidder_id) AS winner
FROM bids JOIN m USING (auction) WHERE time = last_time
GROUP BY auction, last_time HAVING count(DISTINCT bidder_id) >= 2
