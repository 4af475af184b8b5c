WITH s AS (SELECT bidder_id, coalesce(max(outcome) = 1, false) AS bot, avg(vote) AS score FROM bag_votes
           GROUP BY bidder_id HAVING count(vote) > 0),
c AS (SELECT DISTINCT score AS cutoff FROM s)
SELECT cutoff, count(*) FILTER (score >= cutoff) AS flagged, count(*) FILTER (score >= cutoff AND bot) AS caught,
       count(*) FILTER (score >= cutoff AND bot) / count(*) FILTER (score >= cutoff) AS precision,
       count(*) FILTER (score >= cutoff AND bot) / nullif(count(*) FILTER (bot), 0) AS recall,
       count(*) FILTER (score >= cutoff AND NOT bot) / nullif(count(*) FILTER (NOT bot), 0) AS false_alarm_rate
FROM c CROSS JOIN s GROUP BY cutoff
