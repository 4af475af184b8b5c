WITH p AS (SELECT bidder_id, CASE WHEN time < 9680000000000000 THEN 1 WHEN time > 9680000000000000 AND time < 9740000000000000 THEN 2 WHEN time > 9740000000000000 THEN 3 END AS period, time FROM bids),
s AS (SELECT bidder_id, period, max(time) - min(time) AS span FROM p WHERE period IS NOT NULL GROUP BY 1, 2),
b AS (SELECT bidder_id, count(*) AS bc, count(period) AS inp FROM p GROUP BY 1),
t AS (SELECT b.bidder_id, b.bc, b.inp, coalesce(sum(s.span), 0) AS tot FROM b LEFT JOIN s USING (bidder_id)
      GROUP BY b.bidder_id, b.bc, b.inp),
r AS (SELECT bidder_id, inp, CASE WHEN inp = 0 THEN 0.0 WHEN tot = 0 THEN 'inf'::DOUBLE ELSE bc / tot END AS raw FROM t),
m AS (SELECT median(raw) FILTER (WHERE inp > 0) AS m_all,
             median(raw) FILTER (WHERE inp > 0 AND NOT isinf(raw)) AS m_fin FROM r),
f AS (SELECT CASE WHEN m_all IS NULL THEN 0.0 WHEN isinf(m_all) OR isnan(m_all) THEN coalesce(m_fin, 0.0)
                  ELSE m_all END AS fill FROM m)
SELECT bidder_id, CASE WHEN isinf(raw) THEN fill ELSE raw END AS bid_density FROM r, f
