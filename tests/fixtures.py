"""Small hand-made bid logs with known feature values (made up for the tests)."""

U = 52_631_366
T1 = 9_640_000_000_000_000
T2 = 9_700_000_000_000_000
T3 = 9_770_000_000_000_000

# bid_id, bidder, auction, device, base, offset, country, ip, url
GOLDEN_ROWS = [
    (1, "A", "a1", "d1", T1, 0, "in", "i1", "u1"),
    (2, "A", "a1", "d1", T1, 0, "in", "i1", "u1"),
    (3, "A", "a2", "d2", T1, 2, "in", "i2", "u1"),
    (4, "A", "a1", "d2", T1, 6, "us", "i2", "u2"),
    (5, "A", "a2", "d1", T1, 12, "us", "i1", "u2"),
    (6, "A", "a2", "d1", T1, 32, "de", "i1", "u2"),
    (7, "A", "a3", "d1", T2, 0, "in", "i3", "u1"),
    (8, "A", "a3", "d3", T2, 1, "in", "i3", "u1"),
    (9, "A", "a3", "d3", T2, 9, "ng", "i3", "u3"),
    (10, "A", "a3", "d3", T2, 19, "ng", "i4", "u3"),
    (11, "B", "a1", "d1", T1, 5, "tr", "i5", "u1"),
    (12, "B", "a1", "d2", T1, 6, "tr", "i5", "u1"),
    (13, "B", "a2", "d2", T1, 40, "", "i6", "u1"),
    (14, "C", "a3", "d1", T2, 25, "id", "i7", "u4"),
    (15, "D", "a4", "d1", T3, -100, "us", "i8", "u5"),
    (16, "D", "a4", "d1", T3, -50, "us", "i8", "u5"),
    (17, "D", "a4", "d1", T3, -10, "us", "i8", "u5"),
]

BID_DDL = ("bid_id long, bidder_id string, auction string, merchandise string, device string, time long, "
           "country string, ip string, url string")

# Expected features before the mask, as multiples of their unit (1, U or U squared).
EXPECTED = {
    "ip_count": (1, [4, 2, 1, 1]),
    "dev_count": (1, [3, 2, 1, 1]),
    "auc_count": (1, [3, 2, 1, 1]),
    "cou_count": (1, [4, 2, 1, 1]),
    "url_count": (1, [3, 1, 1, 1]),
    "bid_count": (1, [10, 3, 1, 3]),
    "tottime": ("U", [51, 35, 0, 90]),
    "bid_density": ("1/U", [0.196078, 0.085714, 0.140896, 0.033333]),
    "max_time_diff": ("U", [1139972.612459, 34, 50, 50]),
    "q3_time_diff": ("U", [10, 25.75, 25.75, 47.5]),
    "q1_time_diff": ("U", [2, 9.25, 9.25, 42.5]),
    "med_time_diff": ("U", [6, 17.5, 17.5, 45]),
    "sd_time_diff": ("U", [379988.745868, 23.334524, 23.334524, 7.071068]),
    "n_zero_bid": (1, [1, 0, 0, 0]),
    "n_four_bid": (1, [3, 1, 0, 0]),
    "n_eight_bid": (1, [2, 0, 0, 0]),
    "sw_auc": (1, [0.375, 0.5, 0, 0]),
    "sw_dev": (1, [0.375, 0.5, 0, 0]),
    "sw_country": (1, [0.375, 0.5, 0, 0]),
    "sw_ip": (1, [0.375, 0.5, 0, 0]),
    "med_sw_auc": ("U", [4, 34, 17.5, 17.5]),
    "med_sw_dev": ("U", [2, 1, 17.5, 17.5]),
    "med_sw_country": ("U", [8, 34, 17.5, 17.5]),
    "med_sw_ip": ("U", [6, 34, 17.5, 17.5]),
    "win_count": (1, [1, 1, 1, 0]),
    "win_density_bids": (1, [0.1, 0.333333, 1, 0]),
    "min_time_diff_auc": ("U", [0, 0, 6, 40]),
    "med_time_diff_auc": ("U", [8, 5, 6, 45]),
    "var_time_diff_auc": ("U2", [51.47619, 16.333333, 50, 50]),
    "n_zero_bid_auc": (1, [1, 1, 0, 0]),
    "n_four_bid_auc": (1, [2, 0, 0, 0]),
    "n_eight_bid_auc": (1, [3, 2, 1, 0]),
    "cfrac1": (1, [0.2, 0, 0, 0]),
    "cfrac2": (1, [0, 0.666667, 0, 0]),
    "cfrac3": (1, [0.2, 0, 0, 1]),
    "cfrac4": (1, [0, 0, 1, 0]),
    "cfrac5": (1, [0.5, 0, 0, 0]),
}


def golden_bids(spark):
    rows = [(i, b, a, None, d, base + off * U, c, ip, url) for i, b, a, d, base, off, c, ip, url in GOLDEN_ROWS]
    return spark.createDataFrame(rows, BID_DDL)


def scale(unit):
    return {1: 1.0, "U": float(U), "1/U": 1.0 / U, "U2": float(U) * U}[unit]
