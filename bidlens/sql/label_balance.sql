WITH l AS (SELECT bidder_id, max(CASE WHEN outcome = 1 THEN 1 ELSE 0 END)::INT AS outcome FROM train_bidders
           WHERE outcome IS NOT NULL GROUP BY bidder_id),
t AS (SELECT outcome, count(*) AS bidders, count_if(bidder_id IN (SELECT bidder_id FROM bids))::BIGINT AS with_bids
      FROM l GROUP BY outcome)
SELECT outcome, bidders, with_bids, with_bids / sum(with_bids) OVER () AS share FROM t
