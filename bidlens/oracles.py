"""DuckDB statements stating what several queries return, for tests.

Each statement lives in ``sql/<query>.sql`` beside this module and runs over
views named after the input tables (bids, bid_uploads, train_bidders,
test_bidders, bag_votes).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for f in sorted(os.listdir(SQL_DIR)):
            if f.endswith(".sql"):
                with open(os.path.join(SQL_DIR, f)) as fh:
                    out[f[:-4]] = fh.read()
    out.update(COMPOSED)
    return out


# The 37-column feature table over a bid source named by ``{bids}``.
FEATURE_TABLE_SQL = """
seq AS (
  SELECT *, time - lag(time) OVER w AS gap,
         (auction <> lag(auction) OVER w)::INT AS a, (device <> lag(device) OVER w)::INT AS d,
         (country <> lag(country) OVER w)::INT AS c, (ip <> lag(ip) OVER w)::INT AS i,
         CASE WHEN time < 9680000000000000 THEN 1 WHEN time > 9680000000000000 AND time < 9740000000000000 THEN 2
              WHEN time > 9740000000000000 THEN 3 END AS period
  FROM {bids} WINDOW w AS (PARTITION BY bidder_id ORDER BY time, bid_id)),
spans AS (SELECT bidder_id, period, max(time) - min(time) AS span FROM seq WHERE period IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT bidder_id, sum(span) AS tottime FROM spans GROUP BY 1),
own AS (
  SELECT bidder_id,
    count(DISTINCT ip) + max((ip IS NULL)::INT) AS ip_count,
    count(DISTINCT device) + max((device IS NULL)::INT) AS dev_count,
    count(DISTINCT auction) + max((auction IS NULL)::INT) AS auc_count,
    count(DISTINCT country) + max((country IS NULL)::INT) AS cou_count,
    count(DISTINCT url) + max((url IS NULL)::INT) AS url_count,
    count(*) AS bid_count, count(period) AS in_period,
    max(gap)::DOUBLE AS max_time_diff, quantile_cont(gap, 0.75) AS q3_time_diff,
    quantile_cont(gap, 0.25) AS q1_time_diff, quantile_cont(gap, 0.5) AS med_time_diff,
    stddev_samp(gap) AS sd_time_diff,
    count_if(gap = 0) AS n_zero_bid, count_if(gap > 0 AND gap < 212125464) AS n_four_bid,
    count_if(gap >= 212125464 AND gap < 424250928) AS n_eight_bid,
    count_if(gap < 50000000000000) AS np,
    count_if(gap < 50000000000000 AND a IS NULL) AS na, sum(a) FILTER (WHERE gap < 50000000000000) AS sa,
    count_if(gap < 50000000000000 AND d IS NULL) AS nd, sum(d) FILTER (WHERE gap < 50000000000000) AS sd,
    count_if(gap < 50000000000000 AND c IS NULL) AS nc, sum(c) FILTER (WHERE gap < 50000000000000) AS sc,
    count_if(gap < 50000000000000 AND i IS NULL) AS ni, sum(i) FILTER (WHERE gap < 50000000000000) AS si,
    quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND a = 1) AS med_sw_auc,
    quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND d = 1) AS med_sw_dev,
    quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND c = 1) AS med_sw_country,
    quantile_cont(gap, 0.5) FILTER (WHERE gap < 50000000000000 AND i = 1) AS med_sw_ip,
    count_if(country = 'ng') / count(*) AS cfrac1, count_if(country = 'tr') / count(*) AS cfrac2,
    count_if(country = 'us') / count(*) AS cfrac3, count_if(country = 'id') / count(*) AS cfrac4,
    count_if(country = 'in') / count(*) AS cfrac5
  FROM seq GROUP BY bidder_id),
dl AS (SELECT bidder_id, time - lag(time) OVER (PARTITION BY auction ORDER BY time, bidder_id, bid_id) AS delay FROM {bids}),
resp AS (SELECT bidder_id, min(delay)::DOUBLE AS min_time_diff_auc, quantile_cont(delay, 0.5) AS med_time_diff_auc,
                var_samp(delay) AS var_time_diff_auc, count_if(delay = 0) AS n_zero_bid_auc,
                count_if(delay > 0 AND delay < 212125464) AS n_four_bid_auc,
                count_if(delay > 0 AND delay < 424250928) AS n_eight_bid_auc
         FROM dl GROUP BY bidder_id),
lastbid AS (SELECT auction, bidder_id FROM (SELECT auction, bidder_id, row_number() OVER
              (PARTITION BY auction ORDER BY time DESC, bidder_id, bid_id) AS rn FROM {bids}) WHERE rn = 1),
astats AS (SELECT auction, count(*) AS abc, max(time) AS max_time FROM {bids} GROUP BY auction),
wins AS (SELECT l.bidder_id, count(*) AS win_count FROM lastbid l JOIN astats USING (auction)
         WHERE abc > 500 AND (max_time < 9649431581247200 OR (max_time > 9690000000000000 AND max_time < 9709431581247200)
               OR (max_time > 9750000000000000 AND max_time < 9769431581247200)) GROUP BY 1),
raw AS (SELECT own.*, coalesce(tot.tottime, 0) AS tottime, resp.min_time_diff_auc, resp.med_time_diff_auc,
               resp.var_time_diff_auc, resp.n_zero_bid_auc, resp.n_four_bid_auc, resp.n_eight_bid_auc,
               coalesce(wins.win_count, 0) AS win_count,
               CASE WHEN in_period = 0 THEN 0.0 WHEN coalesce(tot.tottime, 0) = 0 THEN 'inf'::DOUBLE
                    ELSE bid_count / tot.tottime END AS raw_density
        FROM own LEFT JOIN tot USING (bidder_id) LEFT JOIN resp USING (bidder_id) LEFT JOIN wins USING (bidder_id)),
med AS (SELECT median(max_time_diff) AS f_max, median(q3_time_diff) AS f_q3, median(q1_time_diff) AS f_q1,
               median(med_time_diff) AS f_med, median(sd_time_diff) AS f_sd, median(min_time_diff_auc) AS f_mina,
               median(med_time_diff_auc) AS f_meda, median(var_time_diff_auc) AS f_vara,
               median(raw_density) FILTER (WHERE in_period > 0) AS d_all,
               median(raw_density) FILTER (WHERE in_period > 0 AND NOT isinf(raw_density)) AS d_fin FROM raw),
fills AS (SELECT CASE WHEN d_all IS NULL THEN 0.0 WHEN isinf(d_all) OR isnan(d_all) THEN coalesce(d_fin, 0.0)
                      ELSE d_all END AS density,
                 coalesce(f_max, 0) AS max_time_diff, coalesce(f_q3, 0) AS q3_time_diff,
                 coalesce(f_q1, 0) AS q1_time_diff, coalesce(f_med, 0) AS med_time_diff,
                 coalesce(f_sd, 0) AS sd_time_diff, coalesce(f_med, 0) AS med_sw,
                 coalesce(f_mina, 0) AS min_time_diff_auc, coalesce(f_meda, 0) AS med_time_diff_auc,
                 coalesce(f_vara, 0) AS var_time_diff_auc FROM med),
features AS (
  SELECT r.bidder_id, r.ip_count, r.dev_count, r.auc_count, r.cou_count, r.url_count, r.bid_count,
    r.tottime::BIGINT AS tottime,
    CASE WHEN isinf(r.raw_density) THEN f.density ELSE r.raw_density END AS bid_density,
    coalesce(r.max_time_diff, f.max_time_diff) AS max_time_diff,
    coalesce(r.q3_time_diff, f.q3_time_diff) AS q3_time_diff,
    coalesce(r.q1_time_diff, f.q1_time_diff) AS q1_time_diff,
    coalesce(r.med_time_diff, f.med_time_diff) AS med_time_diff,
    CASE WHEN r.bid_count < 10 THEN 0.0 ELSE coalesce(r.sd_time_diff, f.sd_time_diff) END AS sd_time_diff,
    (CASE WHEN r.bid_count < 10 THEN 0 ELSE r.n_zero_bid END)::BIGINT AS n_zero_bid,
    (CASE WHEN r.bid_count < 10 THEN 0 ELSE r.n_four_bid END)::BIGINT AS n_four_bid,
    (CASE WHEN r.bid_count < 10 THEN 0 ELSE r.n_eight_bid END)::BIGINT AS n_eight_bid,
    CASE WHEN np = 0 OR na > 0 THEN 0.0 ELSE sa / np END AS sw_auc,
    CASE WHEN np = 0 OR nd > 0 THEN 0.0 ELSE sd / np END AS sw_dev,
    CASE WHEN np = 0 OR nc > 0 THEN 0.0 ELSE sc / np END AS sw_country,
    CASE WHEN np = 0 OR ni > 0 THEN 0.0 ELSE si / np END AS sw_ip,
    coalesce(r.med_sw_auc, f.med_sw) AS med_sw_auc, coalesce(r.med_sw_dev, f.med_sw) AS med_sw_dev,
    coalesce(r.med_sw_country, f.med_sw) AS med_sw_country, coalesce(r.med_sw_ip, f.med_sw) AS med_sw_ip,
    r.win_count::BIGINT AS win_count, r.win_count / r.bid_count AS win_density_bids,
    coalesce(r.min_time_diff_auc, f.min_time_diff_auc) AS min_time_diff_auc,
    coalesce(r.med_time_diff_auc, f.med_time_diff_auc) AS med_time_diff_auc,
    coalesce(r.var_time_diff_auc, f.var_time_diff_auc) AS var_time_diff_auc,
    coalesce(r.n_zero_bid_auc, 0)::BIGINT AS n_zero_bid_auc, coalesce(r.n_four_bid_auc, 0)::BIGINT AS n_four_bid_auc,
    coalesce(r.n_eight_bid_auc, 0)::BIGINT AS n_eight_bid_auc,
    r.cfrac1, r.cfrac2, r.cfrac3, r.cfrac4, r.cfrac5
  FROM raw r, fills f)
"""

FEATURE_COLUMNS_SQL = (
    "bidder_id, ip_count, dev_count, auc_count, cou_count, url_count, bid_count, tottime, bid_density, "
    "max_time_diff, q3_time_diff, q1_time_diff, med_time_diff, sd_time_diff, n_zero_bid, n_four_bid, n_eight_bid, "
    "sw_auc, sw_dev, sw_country, sw_ip, med_sw_auc, med_sw_dev, med_sw_country, med_sw_ip, win_count, "
    "win_density_bids, min_time_diff_auc, med_time_diff_auc, var_time_diff_auc, n_zero_bid_auc, n_four_bid_auc, "
    "n_eight_bid_auc, cfrac1, cfrac2, cfrac3, cfrac4, cfrac5"
)

BIDDER_FEATURE_TABLE_SQL = "WITH " + FEATURE_TABLE_SQL.format(bids="bids") + "SELECT * FROM features"

# Labels: 1 if any non-null label is 1, bidders with only null labels dropped.
_LABELS = ("labels AS (SELECT bidder_id, max(CASE WHEN outcome = 1 THEN 1 ELSE 0 END)::INT AS outcome "
           "FROM train_bidders WHERE outcome IS NOT NULL GROUP BY bidder_id),")

TRAINING_SET_SQL = ("WITH " + _LABELS + FEATURE_TABLE_SQL.format(bids="bids")
                    + "SELECT l.bidder_id, l.outcome, f.* EXCLUDE (bidder_id) FROM labels l JOIN features f USING (bidder_id)")

SCORING_SET_SQL = ("WITH " + FEATURE_TABLE_SQL.format(bids="bids")
                   + "SELECT f.* FROM features f WHERE bidder_id IN (SELECT bidder_id FROM test_bidders)")

FILL_VALUES_SQL = "WITH " + FEATURE_TABLE_SQL.format(bids="bids") + "SELECT * FROM fills"

FAST_BIDDER_PROFILE_SQL = (
    "WITH " + FEATURE_TABLE_SQL.format(bids="bids")
    + "SELECT r.bidder_id, r.ip_count, r.dev_count, r.auc_count, r.cou_count, r.url_count, r.bid_count, "
    "coalesce(r.max_time_diff, f.max_time_diff) AS max_time_diff, coalesce(r.q3_time_diff, f.q3_time_diff) AS q3_time_diff, "
    "coalesce(r.q1_time_diff, f.q1_time_diff) AS q1_time_diff, coalesce(r.med_time_diff, f.med_time_diff) AS med_time_diff, "
    "coalesce(r.sd_time_diff, f.sd_time_diff) AS sd_time_diff, r.n_zero_bid::BIGINT AS n_zero_bid, "
    "r.n_four_bid::BIGINT AS n_four_bid, r.n_eight_bid::BIGINT AS n_eight_bid FROM raw r, fills f"
)

FEATURE_TABLE_CHECKS_SQL = (
    "WITH " + FEATURE_TABLE_SQL.format(bids="bids")
    + "SELECT (SELECT count(DISTINCT bidder_id) FROM bids) AS bidders, count(*) AS rows, 0::BIGINT AS null_cells, "
    "0::BIGINT AS infinite_cells, count_if(bid_count < 10)::BIGINT AS masked, count_if(tottime = 0)::BIGINT AS no_active_time, "
    "count_if(win_count = 0)::BIGINT AS no_wins FROM features"
)

COMPOSED = {
    "bidder_feature_table": BIDDER_FEATURE_TABLE_SQL,
    "training_set": TRAINING_SET_SQL,
    "scoring_set": SCORING_SET_SQL,
    "fill_values": FILL_VALUES_SQL,
    "fast_bidder_profile": FAST_BIDDER_PROFILE_SQL,
    "feature_table_checks": FEATURE_TABLE_CHECKS_SQL,
}
