WITH bags AS (SELECT DISTINCT bag FROM bag_votes),
o AS (SELECT bidder_id, max(outcome) AS outcome FROM bag_votes GROUP BY bidder_id),
c AS (SELECT g.bag, v.bidder_id, count_if(v.vote = 0) AS v0, count_if(v.vote = 1) AS v1
      FROM bags g JOIN bag_votes v ON v.bag <= g.bag GROUP BY g.bag, v.bidder_id),
e AS (SELECT c.bag, ((v1 > v0)::INT <> o.outcome)::INT AS wrong FROM c JOIN o USING (bidder_id) WHERE v0 + v1 > 0)
SELECT g.bag::INT AS n_trees, count(e.wrong) AS counted, avg(e.wrong) AS oob_error
FROM bags g LEFT JOIN e USING (bag) GROUP BY g.bag
