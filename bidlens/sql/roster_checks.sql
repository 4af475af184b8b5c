WITH tr AS (SELECT bidder_id, count(*) AS r, max((outcome = 1)::INT) AS h1, max((outcome = 0)::INT) AS h0,
                   count_if(outcome IS NULL) AS nn FROM train_bidders GROUP BY bidder_id),
te AS (SELECT bidder_id, count(*) AS r FROM test_bidders GROUP BY bidder_id),
act AS (SELECT DISTINCT bidder_id FROM bids)
SELECT 'train' AS roster, sum(r)::BIGINT AS rows, count(*) AS bidders, (sum(r) - count(*))::BIGINT AS repeated_rows,
       count_if(bidder_id IN (SELECT bidder_id FROM act))::BIGINT AS with_bids,
       count_if(bidder_id NOT IN (SELECT bidder_id FROM act))::BIGINT AS without_bids,
       count_if(bidder_id IN (SELECT bidder_id FROM te))::BIGINT AS in_other_roster,
       count_if(h1 = 1 AND h0 = 1)::BIGINT AS conflicting, sum(nn)::BIGINT AS null_outcome FROM tr
UNION ALL
SELECT 'test', sum(r)::BIGINT, count(*), (sum(r) - count(*))::BIGINT,
       count_if(bidder_id IN (SELECT bidder_id FROM act))::BIGINT,
       count_if(bidder_id NOT IN (SELECT bidder_id FROM act))::BIGINT,
       count_if(bidder_id IN (SELECT bidder_id FROM tr))::BIGINT, NULL::BIGINT, NULL::BIGINT FROM te
