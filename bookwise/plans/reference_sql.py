"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant is a full query over the capture tables registered as views under
their own names. They are plain row-at-a-time statements with whole-series
windows: easy to read, not meant to scale. Tests compare the Spark queries with
them.
"""

from __future__ import annotations

import re

# Ticks: one row per (feed_id, seq), the earliest-landed copy, with level-1 values.
TICKS_CTE = """
ticks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY feed_id, seq ORDER BY landed_at) AS rn
    FROM depth_snapshots s) WHERE rn = 1
),
t1 AS (
  SELECT instrument, feed_id, seq, received_at, source_time, bids, asks,
         date_trunc('minute', timezone('UTC', received_at)) AS minute,
         coalesce(bids[1].price, 0.0) AS bid_price_1, coalesce(asks[1].price, 0.0) AS ask_price_1,
         coalesce(bids[1].size, 0.0) AS bid_size_1, coalesce(asks[1].size, 0.0) AS ask_size_1
  FROM ticks
)"""

# Latest bars: one row per (feed_id, minute) with the greatest total_ticks, and gap-free segments.
BAR_COLUMNS_AFTER_KEYS = ["instrument", "total_ticks", "meaningful_ticks", "meaningful_ratio", "open_bid", "high_bid",
                          "low_bid", "close_bid", "open_ask", "high_ask", "low_ask", "close_ask"] + [
    f"density_gradient_{s}_{s + 10}" for s in range(0, 60, 10)]
# Rows tying on total_ticks: the greatest whole row wins, column by column, nulls lowest.
BAR_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in BAR_COLUMNS_AFTER_KEYS)

BARS_CTE = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.* REPLACE (timezone('UTC', minute) AS minute),
           row_number() OVER (PARTITION BY feed_id, minute ORDER BY total_ticks DESC, {BAR_TIE_BREAK}) AS rn
    FROM minute_bars b) WHERE rn = 1
),
seg AS (
  SELECT *, sum(brk) OVER (PARTITION BY feed_id ORDER BY minute ROWS UNBOUNDED PRECEDING) AS segment
  FROM (SELECT *, CASE WHEN lag(minute) OVER (PARTITION BY feed_id ORDER BY minute) = minute - INTERVAL 1 MINUTE
                       THEN 0 ELSE 1 END AS brk FROM latest)
)"""

SEGMENT_WINDOW = "WINDOW w AS (PARTITION BY feed_id, segment ORDER BY minute)"

OHLC_BARS = f"""
WITH {TICKS_CTE}
SELECT feed_id, minute,
  arg_min(bid_price_1, (received_at, seq)) AS open_bid,
  CASE WHEN bool_or(isnan(bid_price_1)) THEN 'NaN'::DOUBLE ELSE max(bid_price_1) END AS high_bid,
  CASE WHEN bool_or(isnan(bid_price_1)) THEN 'NaN'::DOUBLE ELSE min(bid_price_1) END AS low_bid,
  arg_max(bid_price_1, (received_at, seq)) AS close_bid,
  arg_min(ask_price_1, (received_at, seq)) AS open_ask,
  CASE WHEN bool_or(isnan(ask_price_1)) THEN 'NaN'::DOUBLE ELSE max(ask_price_1) END AS high_ask,
  CASE WHEN bool_or(isnan(ask_price_1)) THEN 'NaN'::DOUBLE ELSE min(ask_price_1) END AS low_ask,
  arg_max(ask_price_1, (received_at, seq)) AS close_ask
FROM t1 GROUP BY feed_id, minute
"""

# A feed's instrument: the code most of its snapshots carry (ties: the smallest code).
FEED_INSTRUMENT_CTE = """
feed_inst AS (
  SELECT feed_id, instrument FROM (
    SELECT feed_id, instrument, row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, instrument) AS rn
    FROM depth_snapshots GROUP BY feed_id, instrument) WHERE rn = 1
)"""

MEANINGFUL_CTE = """
flagged AS (
  SELECT *, CASE WHEN pb IS NULL THEN TRUE
                 WHEN isnan(bid_price_1) OR isnan(pb) OR isnan(ask_price_1) OR isnan(pa) THEN TRUE
                 ELSE bid_price_1 <> pb OR ask_price_1 <> pa END AS meaningful
  FROM (SELECT *, lag(bid_price_1) OVER o AS pb, lag(ask_price_1) OVER o AS pa FROM t1
        WINDOW o AS (PARTITION BY feed_id ORDER BY received_at, seq))
)"""

TICK_ACTIVITY = f"""
WITH {TICKS_CTE}, {MEANINGFUL_CTE}
SELECT feed_id, minute, count(*) AS total_ticks, count_if(meaningful) AS meaningful_ticks,
       count_if(meaningful) / count(*) AS meaningful_ratio
FROM flagged GROUP BY feed_id, minute
"""

MINUTE_BARS_FROM_TICKS = f"""
WITH {TICKS_CTE}, {MEANINGFUL_CTE}, {FEED_INSTRUMENT_CTE}
SELECT any_value(f.instrument) AS instrument, feed_id, minute, count(*) AS total_ticks,
  count_if(meaningful) AS meaningful_ticks, count_if(meaningful) / count(*) AS meaningful_ratio,
  arg_min(bid_price_1, (received_at, seq)) AS open_bid,
  CASE WHEN bool_or(isnan(bid_price_1)) THEN 'NaN'::DOUBLE ELSE max(bid_price_1) END AS high_bid,
  CASE WHEN bool_or(isnan(bid_price_1)) THEN 'NaN'::DOUBLE ELSE min(bid_price_1) END AS low_bid,
  arg_max(bid_price_1, (received_at, seq)) AS close_bid,
  arg_min(ask_price_1, (received_at, seq)) AS open_ask,
  CASE WHEN bool_or(isnan(ask_price_1)) THEN 'NaN'::DOUBLE ELSE max(ask_price_1) END AS high_ask,
  CASE WHEN bool_or(isnan(ask_price_1)) THEN 'NaN'::DOUBLE ELSE min(ask_price_1) END AS low_ask,
  arg_max(ask_price_1, (received_at, seq)) AS close_ask
FROM flagged JOIN feed_inst f USING (feed_id) GROUP BY feed_id, minute HAVING count(*) > 1
"""

TICK_VOLUME = f"""
WITH {TICKS_CTE}, {FEED_INSTRUMENT_CTE}
SELECT feed_id, f.instrument, minute, count(*) AS ticks FROM t1 JOIN feed_inst f USING (feed_id)
GROUP BY feed_id, f.instrument, minute
"""

FEED_LATENCY = f"""
WITH {TICKS_CTE},
lat AS (SELECT *, (epoch_us(received_at) - epoch_us(source_time)) / 1e6 AS latency FROM t1)
SELECT feed_id, minute, count(*) AS ticks, count(source_time) AS stamped, avg(latency) AS mean_latency,
       max(latency) AS max_latency, min(latency) AS min_latency
FROM lat GROUP BY feed_id, minute
"""

ORDER_FLOW = f"""
WITH {TICKS_CTE},
p AS (SELECT *, lag(bid_size_1) OVER o AS pb, lag(ask_size_1) OVER o AS pa FROM t1
      WINDOW o AS (PARTITION BY feed_id ORDER BY received_at, seq))
SELECT feed_id, seq,
  CASE WHEN pb IS NULL THEN 0.0 WHEN isnan(bid_size_1 - pb) THEN 'NaN'::DOUBLE ELSE greatest(bid_size_1 - pb, 0.0) END AS buy,
  CASE WHEN pa IS NULL THEN 0.0 WHEN isnan(ask_size_1 - pa) THEN 'NaN'::DOUBLE ELSE greatest(ask_size_1 - pa, 0.0) END AS sell
FROM p
"""

SIDE_SIZES = " + ".join(f"coalesce({{side}}[{i}].size, 0.0)" for i in range(1, 11))

BOOK_CONTROL = f"""
WITH {TICKS_CTE},
s AS (SELECT feed_id, seq, {SIDE_SIZES.format(side='bids')} AS b, {SIDE_SIZES.format(side='asks')} AS a FROM ticks)
SELECT feed_id, seq,
  CASE WHEN isnan(a) OR isnan(b) THEN NULL WHEN b > a THEN 'bids' WHEN a > b THEN 'sellers' ELSE 'balanced' END AS control,
  CASE WHEN isnan(a) OR isnan(b) THEN NULL ELSE abs(b - a) END AS excess,
  CASE WHEN isnan(a) OR isnan(b) OR (a = 0 AND b = 0) THEN NULL ELSE least(a, b) / greatest(a, b) END AS ratio
FROM s
"""

SIDE_VALUE = " + ".join(f"coalesce({{side}}[{i}].price, 0.0) * coalesce({{side}}[{i}].size, 0.0)" for i in range(1, 11))

BOOK_VWAP = f"""
WITH {TICKS_CTE},
s AS (SELECT feed_id, minute, {SIDE_VALUE.format(side='bids')} + {SIDE_VALUE.format(side='asks')} AS pv,
             {SIDE_SIZES.format(side='bids')} + {SIDE_SIZES.format(side='asks')} AS sz
      FROM t1)
SELECT feed_id, minute, CASE WHEN sum(sz) = 0 THEN NULL ELSE sum(pv) / sum(sz) END AS vwap FROM s GROUP BY feed_id, minute
"""

SPREAD_IMBALANCE_BARS = f"""
WITH {TICKS_CTE},
s AS (SELECT feed_id, minute, ask_price_1 - bid_price_1 AS spread,
        CASE WHEN bid_size_1 + ask_size_1 = 0 THEN NULL ELSE (bid_size_1 - ask_size_1) / (bid_size_1 + ask_size_1) END AS top,
        CASE WHEN ({SIDE_SIZES.format(side='bids')}) + ({SIDE_SIZES.format(side='asks')}) = 0 THEN NULL
             ELSE (({SIDE_SIZES.format(side='bids')}) - ({SIDE_SIZES.format(side='asks')}))
                  / (({SIDE_SIZES.format(side='bids')}) + ({SIDE_SIZES.format(side='asks')})) END AS book
      FROM t1)
SELECT feed_id, minute, avg(spread) AS mean_spread, avg(top) AS mean_top_imbalance, avg(book) AS mean_book_imbalance
FROM s GROUP BY feed_id, minute
"""

FORWARD_DELTA = f"""
WITH {BARS_CTE}
SELECT feed_id, minute, lead(close_bid, 5) OVER w - open_ask AS d FROM seg {SEGMENT_WINDOW}
"""

FORWARD_MID_DELTA = f"""
WITH {BARS_CTE}
SELECT feed_id, minute, lead((close_bid + close_ask) / 2, 5) OVER w - (open_bid + open_ask) / 2 AS d_mid
FROM seg {SEGMENT_WINDOW}
"""

BINARY_LABEL = f"""
WITH {BARS_CTE}, f AS (SELECT feed_id, minute, lead(close_bid, 5) OVER w - open_ask AS d FROM seg {SEGMENT_WINDOW})
SELECT feed_id, minute, CASE WHEN d IS NULL THEN NULL WHEN d > 0 THEN 1 ELSE 0 END AS label FROM f
"""

LAG_FEATURES = f"""
WITH {BARS_CTE}
SELECT feed_id, minute,
  {", ".join(f"lag(close_bid, {k}) OVER w AS close_bid_lag_{k}" for k in (1, 2, 5, 10, 15, 30))},
  {", ".join(f"lag(close_ask, {k}) OVER w AS close_ask_lag_{k}" for k in (1, 2, 5, 10, 15, 30))}
FROM seg {SEGMENT_WINDOW}
"""

LEVEL_DIFF = f"""
WITH {BARS_CTE}
SELECT feed_id, minute, close_bid, close_ask, total_ticks,
  close_bid - lag(close_bid) OVER w AS close_bid_diff, close_ask - lag(close_ask) OVER w AS close_ask_diff,
  total_ticks - lag(total_ticks) OVER w AS total_ticks_diff
FROM seg {SEGMENT_WINDOW}
"""

LOG_RETURNS = f"""
WITH {BARS_CTE},
r AS (SELECT feed_id, minute, segment,
        CASE WHEN close_bid > 0 AND lag(close_bid) OVER w > 0 THEN ln(close_bid / lag(close_bid) OVER w) END AS r
      FROM seg {SEGMENT_WINDOW})
SELECT feed_id, minute, r, {", ".join(f"lag(r, {k}) OVER w AS r_lag_{k}" for k in range(1, 6))}
FROM r {SEGMENT_WINDOW}
"""


def _rolling(n: int, expr: str, stat: str) -> str:
    return (f"CASE WHEN row_number() OVER w >= {n} AND count({expr}) OVER (w ROWS {n - 1} PRECEDING) = {n} "
            f"THEN {stat}({expr}) OVER (w ROWS {n - 1} PRECEDING) END")


ROLLING_STATS = f"""
WITH {BARS_CTE}
SELECT feed_id, minute,
  {", ".join(f"{_rolling(n, 'close_bid', 'avg')} AS mean_{n}, {_rolling(n, 'close_bid', 'stddev_samp')} AS std_{n}"
             for n in (5, 10, 20))}
FROM seg {SEGMENT_WINDOW}
"""

BOLLINGER = f"""
WITH {BARS_CTE},
b AS (SELECT feed_id, minute, {_rolling(20, 'close_bid', 'avg')} AS mid, {_rolling(20, 'close_bid', 'stddev_pop')} AS sd
      FROM seg {SEGMENT_WINDOW})
SELECT feed_id, minute, mid AS mid_band, mid + 2 * sd AS upper_band, mid - 2 * sd AS lower_band FROM b
"""

SPREAD_ZSCORE = f"""
WITH {BARS_CTE},
s AS (SELECT *, open_ask - close_bid AS spread FROM seg),
z AS (SELECT feed_id, minute, spread, {_rolling(30, 'spread', 'avg')} AS mu, {_rolling(30, 'spread', 'stddev_samp')} AS sd
      FROM s {SEGMENT_WINDOW})
SELECT feed_id, minute, spread, CASE WHEN sd <> 0 THEN (spread - mu) / sd END AS zscore FROM z
"""

ACTIVITY_SHOCKS = f"""
WITH {BARS_CTE},
l AS (SELECT feed_id, minute, segment, ln(1 + total_ticks) AS tl, ln(1 + meaningful_ticks) AS ml FROM seg),
d AS (SELECT *, tl - lag(tl) OVER w AS td, ml - lag(ml) OVER w AS md FROM l {SEGMENT_WINDOW})
SELECT feed_id, minute, tl AS total_ticks_log, td AS total_ticks_dlog,
  CASE WHEN abs(td) > 1.0 THEN 1 ELSE 0 END AS total_ticks_shock,
  ml AS meaningful_ticks_log, md AS meaningful_ticks_dlog,
  CASE WHEN abs(md) > 1.0 THEN 1 ELSE 0 END AS meaningful_ticks_shock,
  CASE WHEN abs(td) > 1.0 THEN 1 ELSE 0 END AS any_total_shock
FROM d
"""

CLEAN_QUOTES = f"""
WITH {BARS_CTE},
r AS (SELECT feed_id, minute, CASE WHEN (close_ask + close_bid) / 2 <> 0
                                   THEN (close_ask - close_bid) / ((close_ask + close_bid) / 2) END AS rel FROM latest)
SELECT feed_id, minute, CASE WHEN rel > 0.001 THEN 0.001 ELSE rel END AS rel_capped FROM r WHERE rel IS NULL OR rel >= 0
"""

COMPLETE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})"
    for c in ["open_bid", "high_bid", "low_bid", "close_bid", "open_ask", "high_ask", "low_ask", "close_ask"]
    + [f"density_gradient_{s}_{s + 10}" for s in range(0, 60, 10)]
)

TRIM_WARMUP = f"""
WITH {BARS_CTE},
c AS (SELECT feed_id, minute, ({COMPLETE}) AS complete FROM latest),
f AS (SELECT feed_id, min(minute) AS first_ok FROM c WHERE complete GROUP BY feed_id)
SELECT c.feed_id, c.minute, coalesce(c.complete, FALSE) AS complete FROM c JOIN f USING (feed_id) WHERE c.minute >= f.first_ok
"""

CHRONO_SPLIT = f"""
WITH {BARS_CTE},
r AS (SELECT feed_id, minute, row_number() OVER (PARTITION BY feed_id ORDER BY minute DESC) AS from_end,
             floor(0.10 * count(*) OVER (PARTITION BY feed_id)) AS k FROM latest)
SELECT feed_id, minute, CASE WHEN k > 0 AND from_end <= k THEN 'validation' ELSE 'train' END AS split FROM r
"""

CONTIGUOUS_SEGMENTS = """
WITH b AS (SELECT feed_id, timezone('UTC', minute) AS minute FROM minute_bars),
s AS (SELECT feed_id, minute, CASE WHEN lag(minute) OVER o = minute - INTERVAL 1 MINUTE THEN 0 ELSE 1 END AS brk
      FROM b WINDOW o AS (PARTITION BY feed_id ORDER BY minute))
SELECT feed_id, minute, sum(brk) OVER (PARTITION BY feed_id ORDER BY minute, brk ROWS UNBOUNDED PRECEDING) - 1 AS segment
FROM s
"""

def ny_closed(ts: str) -> str:
    """SQL condition: the New York 17:00 session is closed at UTC timestamp ``ts``."""
    local = f"timezone('America/New_York', timezone('UTC', {ts}))"
    lm = f"(hour({local}) * 60 + minute({local}))"
    dow = f"isodow({local})"
    return (f"(({lm} BETWEEN 1020 AND 1034) OR ({dow} = 5 AND {lm} >= 1020) OR {dow} = 6 "
            f"OR ({dow} = 7 AND {lm} < 1035))")


TRADING_MINUTES = f"""
WITH b AS (SELECT instrument, feed_id, timezone('UTC', minute) AS minute, total_ticks FROM minute_bars)
SELECT b.instrument, b.feed_id, b.minute, b.total_ticks
FROM b JOIN instruments i USING (instrument)
WHERE i.session = 'always' OR (i.session = 'ny1700' AND NOT {ny_closed('b.minute')})
"""

CALENDAR_FEATURES = f"""
WITH {BARS_CTE}
SELECT s.feed_id, s.minute, hour(s.minute) AS hour, isodow(s.minute) - 1 AS weekday, day(s.minute) AS day_of_month,
  CASE WHEN i.session = 'ny1700' THEN
    ((hour(timezone('America/New_York', timezone('UTC', s.minute))) * 60
      + minute(timezone('America/New_York', timezone('UTC', s.minute))) - 1035 + 1440) % 1440) + 1 END AS session_minute
FROM seg s LEFT JOIN instruments i USING (instrument)
"""

BAR_NUMERIC = (["total_ticks", "meaningful_ticks", "meaningful_ratio", "open_bid", "high_bid", "low_bid", "close_bid",
                "open_ask", "high_ask", "low_ask", "close_ask"]
               + [f"density_gradient_{s}_{s + 10}" for s in range(0, 60, 10)])

FINITE_CHECK = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count_if(isnan({c}::DOUBLE)) AS nans, count_if(isinf({c}::DOUBLE)) AS infinities, "
    f"count_if({c} IS NULL) AS nulls, count_if(isnan({c}::DOUBLE)) + count_if(isinf({c}::DOUBLE)) = 0 AS ok "
    f"FROM minute_bars"
    for c in BAR_NUMERIC
)

DESCRIBE_FEATURES = f"WITH {BARS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM latest)"
    for c in BAR_NUMERIC
)

SCALED = [("meaningful_ratio", "meaningful_ratio")] + [
    (f"density_gradient_{s}_{s + 10}", f"density_gradient_{s}_{s + 10}") for s in range(0, 60, 10)] + [
    ("total_ticks", "ln(1 + total_ticks)"), ("meaningful_ticks", "ln(1 + meaningful_ticks)")]

FIT_SCALER = f"""
WITH {BARS_CTE},
q AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS feature, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
    f"quantile_cont(v, 0.75) AS q75 FROM (SELECT CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END AS v FROM latest)"
    for name, expr in SCALED)})
SELECT feature, q50 AS center, CASE WHEN q75 - q25 IS NULL OR q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM q
"""

PCT_CHANGE = f"""
WITH {BARS_CTE},
p AS (SELECT feed_id, minute, row_number() OVER w AS rn,
  {", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x_{i}, "
             f"lag(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) OVER w AS p_{i}"
             for i, c in enumerate(BAR_NUMERIC))}
  FROM seg {SEGMENT_WINDOW})
SELECT feed_id, minute,
  {", ".join(f"CASE WHEN x_{i} IS NULL OR p_{i} IS NULL THEN NULL WHEN p_{i} = 0 THEN "
             f"(CASE WHEN x_{i} <> 0 THEN 0.0 END) ELSE x_{i} / p_{i} - 1 END AS {c}_pct"
             for i, c in enumerate(BAR_NUMERIC))}
FROM p WHERE rn > 1
"""

PRICE_FEATURES = f"""
WITH {BARS_CTE},
m AS (SELECT feed_id, minute, segment, close_ask, close_bid, (open_bid + open_ask) / 2 AS o, (high_bid + high_ask) / 2 AS h,
             (low_bid + low_ask) / 2 AS l, (close_bid + close_ask) / 2 AS c FROM seg),
p AS (SELECT *, CASE WHEN c > 0 THEN ln(c) END AS p FROM m)
SELECT feed_id, minute, p, p - lag(p) OVER w AS r,
  CASE WHEN l <> 0 AND h / l > 0 THEN ln(h / l) END AS hl,
  CASE WHEN o <> 0 AND c / o > 0 THEN ln(c / o) END AS oc,
  CASE WHEN c <> 0 THEN (close_ask - close_bid) / c END AS spr
FROM p {SEGMENT_WINDOW}
"""

PATH_RE = (r"^/([^/]+)/orderbook_data/(\d{4}-\d{2}-\d{2})/([A-Z]{6})_orderbook_ticks_"
           r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6})\.joblib$")

CATALOG_CTE = f"""
listed AS (SELECT path, min(arrived_at) AS arrived_at, count(*) AS listings FROM deliveries GROUP BY path),
parsed AS (
  SELECT *, regexp_matches(path, '{PATH_RE}') AND
            regexp_extract(path, '{PATH_RE}', 2) = substr(regexp_extract(path, '{PATH_RE}', 4), 1, 10) AS valid,
         try_strptime(regexp_extract(path, '{PATH_RE}', 4), '%Y-%m-%dT%H:%M:%S.%f') AS stamp_raw
  FROM listed
),
catalog AS (
  SELECT path, coalesce(valid, FALSE) AS valid,
    CASE WHEN valid THEN regexp_extract(path, '{PATH_RE}', 1) END AS host,
    CASE WHEN valid THEN regexp_extract(path, '{PATH_RE}', 3) END AS instrument,
    CASE WHEN valid THEN stamp_raw END AS stamp,
    CASE WHEN valid THEN date_trunc('minute', stamp_raw) - INTERVAL 1 MINUTE END AS minute,
    timezone('UTC', arrived_at) AS arrived_at, listings
  FROM parsed
)"""

DELIVERY_CATALOG = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

DUPLICATE_BATCHES = f"""
WITH {CATALOG_CTE},
f AS (SELECT host, minute, count(DISTINCT path) AS files FROM catalog WHERE valid GROUP BY host, minute),
i AS (SELECT host, count(DISTINCT instrument) AS instruments FROM feeds GROUP BY host)
SELECT host, minute, files, instruments FROM f JOIN i USING (host) WHERE files > instruments
"""

TRADE_SIGNALS = """
WITH p AS (SELECT DISTINCT ON (strategy, feed_id, minute) * FROM predictions),
s AS (SELECT *, list_max(probability) AS confidence,
        list_position(probability, list_max(probability)) - 1 AS cls
      FROM p WHERE probability IS NOT NULL AND len(probability) > 0
        AND NOT list_bool_or(list_transform(probability, lambda x: isnan(x) OR x IS NULL)))
SELECT strategy, instrument, feed_id, timezone('UTC', minute) AS minute, cls::INTEGER AS cls, confidence,
  CASE WHEN cls IN (3, 4) THEN 'long' ELSE 'short' END AS direction,
  CASE WHEN cls IN (3, 4) THEN open_ask ELSE open_bid END AS entry_price
FROM s WHERE confidence > 0.5 AND cls IN (1, 2, 3, 4)
"""

CROSS_CTE = f"""
{BARS_CTE},
per AS (SELECT * EXCLUDE (rn) FROM (
  SELECT l.*, i.ordinal, row_number() OVER (PARTITION BY l.instrument, l.minute ORDER BY l.feed_id) AS rn
  FROM latest l JOIN instruments i USING (instrument)) WHERE rn = 1)"""

CROSS_PRICE_RATIO = f"""
WITH {CROSS_CTE}
SELECT a.minute, a.instrument AS instrument_a, b.instrument AS instrument_b,
  CASE WHEN a.close_bid IS NULL OR b.close_bid IS NULL THEN NULL
       WHEN b.close_bid = 0 THEN (CASE WHEN a.close_bid <> 0 THEN 0.0 END)
       ELSE a.close_bid / b.close_bid END AS ratio
FROM per a JOIN per b ON a.minute = b.minute AND a.ordinal < b.ordinal
"""

CROSS_SPREAD_DIFF = f"""
WITH {CROSS_CTE}
SELECT a.minute, a.instrument AS instrument_a, b.instrument AS instrument_b,
  (a.open_ask - a.close_bid) - (b.open_ask - b.close_bid) AS diff
FROM per a JOIN per b ON a.minute = b.minute AND a.ordinal < b.ordinal
"""

SQL = {
    "ohlc_bars": OHLC_BARS,
    "tick_activity": TICK_ACTIVITY,
    "build_minute_bars": MINUTE_BARS_FROM_TICKS,
    "backfill_bars": MINUTE_BARS_FROM_TICKS,
    "tick_volume": TICK_VOLUME,
    "feed_latency": FEED_LATENCY,
    "order_flow": ORDER_FLOW,
    "book_control": BOOK_CONTROL,
    "book_vwap": BOOK_VWAP,
    "spread_imbalance_bars": SPREAD_IMBALANCE_BARS,
    "forward_delta": FORWARD_DELTA,
    "forward_mid_delta": FORWARD_MID_DELTA,
    "binary_label": BINARY_LABEL,
    "lag_features": LAG_FEATURES,
    "level_diff": LEVEL_DIFF,
    "log_returns": LOG_RETURNS,
    "rolling_stats": ROLLING_STATS,
    "bollinger": BOLLINGER,
    "spread_zscore": SPREAD_ZSCORE,
    "activity_shocks": ACTIVITY_SHOCKS,
    "clean_quotes": CLEAN_QUOTES,
    "trim_warmup": TRIM_WARMUP,
    "chrono_split": CHRONO_SPLIT,
    "contiguous_segments": CONTIGUOUS_SEGMENTS,
    "trading_minutes": TRADING_MINUTES,
    "calendar_features": CALENDAR_FEATURES,
    "finite_check": FINITE_CHECK,
    "describe_features": DESCRIBE_FEATURES,
    "fit_scaler": FIT_SCALER,
    "pct_change": PCT_CHANGE,
    "price_features": PRICE_FEATURES,
    "trade_signals": TRADE_SIGNALS,
    "cross_price_ratio": CROSS_PRICE_RATIO,
    "cross_spread_diff": CROSS_SPREAD_DIFF,
}


# DuckDB's isnan() misses NaNs stored with some bit patterns, while their text
# form is always "nan" or "-nan"; the statements test that form instead.
_ISNAN = re.compile(r"isnan\(((?:[^()]|\([^()]*\))*)\)")


def _portable_nan(sql: str) -> str:
    return _ISNAN.sub(lambda m: f"coalesce(({m.group(1)})::VARCHAR ILIKE '%nan%', FALSE)", sql)


def all_sql() -> dict[str, str]:
    return {name: _portable_nan(sql) for name, sql in SQL.items()}
