"""Price series, indicators and correlations in DuckDB SQL."""

from marketloom.plans.common_sql import BARS_SINCE_2020, DAILY_BARS, PRICES_SINCE_2020

PRICE_SNAPSHOT_SUMMARY = f"""
SELECT count(*) AS num_rows, count(DISTINCT stock) AS num_stocks, count(DISTINCT trade_date) AS num_dates,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       min(refresh_date) AS first_refresh, max(refresh_date) AS last_refresh
FROM {PRICES_SINCE_2020}
"""

TRADING_DAY_ORDER = """
SELECT stock, row_number() OVER (PARTITION BY stock ORDER BY trade_date, refresh_date) AS date_order,
       dense_rank() OVER (PARTITION BY stock ORDER BY trade_date) AS day_order,
       trade_date, refresh_date, close_price
FROM price_history
"""

SERIES_EDGES = f"""
SELECT stock, trade_date, close_price,
       row_number() OVER (PARTITION BY stock ORDER BY trade_date) AS from_start,
       row_number() OVER (PARTITION BY stock ORDER BY trade_date DESC) AS from_end
FROM {DAILY_BARS} QUALIFY from_start = 1 OR from_end <= 10
"""

EXTREME_DATE_CLOSES = f"""
SELECT stock, trade_date, trade_date = min(trade_date) OVER () AS is_first,
       trade_date = max(trade_date) OVER () AS is_last, close_price, round_even(close_price, 0) AS close_rounded
FROM {BARS_SINCE_2020} QUALIFY is_first OR is_last
"""

_BARS_WITH_MOVING_AVG = f"""(
    SELECT *, avg(close_price) OVER (PARTITION BY stock ORDER BY trade_date ROWS 29 PRECEDING) AS close_m30_avg
    FROM {BARS_SINCE_2020}
)"""

PRICE_INDICATORS = f"""
WITH padded AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY stock ORDER BY trade_date) AS known,
           row_number() OVER (PARTITION BY stock ORDER BY trade_date DESC) AS from_end
    FROM {_BARS_WITH_MOVING_AVG}
), changes AS (
    SELECT *, known / nullif(lag(known) OVER (PARTITION BY stock ORDER BY trade_date), 0) - 1 AS pct_change
    FROM padded
)
SELECT stock, trade_date, close_price, close_m30_avg, pct_change,
       avg(pct_change) FILTER (from_end <= 30) OVER (PARTITION BY stock) AS recent_mean_return
FROM changes
"""

MOVING_AVERAGE_SERIES = f"""
SELECT stock, trade_date, se, unnest(['close', 'close_m30_avg']) AS series_type,
       unnest([close_price, close_m30_avg]) AS series_value
FROM {_BARS_WITH_MOVING_AVG}
"""

# Brute-force local regression. Expects a `points` table with columns series, x, y and k (neighbour count).
LOCAL_LINEAR_FITS = """(
    WITH distances AS (
        SELECT here.series, here.x, here.y, here.k, other.x - here.x AS dx, other.y - here.y AS dy,
               row_number() OVER (PARTITION BY here.series, here.x ORDER BY abs(other.x - here.x)) AS nearness
        FROM points here JOIN points other USING (series) QUALIFY nearness <= here.k
    ), weighted AS (
        SELECT *, pow(1 - pow(abs(dx) / nullif(max(abs(dx)) OVER (PARTITION BY series, x), 0), 3), 3) AS w
        FROM distances
    )
    SELECT series, x,
           y + if(count(*) FILTER (w > 0) < 2, 0,
                  (sum(w * dx * dx) * sum(w * dy) - sum(w * dx) * sum(w * dx * dy))
                  / (sum(w) * sum(w * dx * dx) - pow(sum(w * dx), 2))) AS smooth
    FROM weighted GROUP BY series, x, y
)"""

SMOOTH_PRICES = f"""
WITH points AS (
    SELECT stock AS series, trade_date AS x, close_price AS y, (count(*) OVER (PARTITION BY stock) + 4) // 5 AS k
    FROM {BARS_SINCE_2020} WHERE close_price IS NOT NULL
)
SELECT series AS stock, x AS trade_date, y AS close_price, smooth AS smooth_close
FROM points JOIN {LOCAL_LINEAR_FITS} USING (series, x)
"""

# Correlation between a.close_price and b.close_price.
_CORRELATION = """
    CASE WHEN count(DISTINCT a.close_price) FILTER (b.close_price IS NOT NULL) > 1
          AND count(DISTINCT b.close_price) FILTER (a.close_price IS NOT NULL) > 1
         THEN corr(a.close_price, b.close_price) END AS close_corr,
    count(a.close_price + b.close_price) AS num_pairs
"""

BENCHMARK_CORR = f"""
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY trade_date) AS n, max(trade_date) OVER () AS max_date
    FROM {BARS_SINCE_2020}
)
SELECT a.stock, {_CORRELATION}, max(a.close_price) FILTER (a.trade_date = a.max_date) AS latest_close,
       a.max_date, count(*) AS num_records
FROM bars a LEFT JOIN bars b ON b.stock = 'ZORQ' AND a.n = b.n
WHERE a.stock <> 'ZORQ' GROUP BY a.stock, a.max_date
"""

BENCHMARK_CORR_BY_DATE = f"""
WITH bars AS {BARS_SINCE_2020}
SELECT a.stock, {_CORRELATION}, min(b.trade_date) AS first_date, max(b.trade_date) AS last_date
FROM bars a LEFT JOIN bars b
  ON b.stock = 'ZORQ' AND a.trade_date = b.trade_date AND a.close_price + b.close_price IS NOT NULL
WHERE a.stock <> 'ZORQ' GROUP BY a.stock
"""

CORRELATED_PEERS = f"""
SELECT (row_number() OVER (ORDER BY round(close_corr, 9) DESC, stock))::INT AS rank_no, stock, close_corr,
       latest_close, num_records, company_name, sector, industry, se
FROM ({BENCHMARK_CORR}) LEFT JOIN tickers ON stock = symbol
WHERE round(close_corr, 9) < 1 QUALIFY rank_no <= 25
"""

INDEX_PEERS = f"""
WITH bars AS (
    SELECT * FROM {BARS_SINCE_2020} SEMI JOIN index_members ON stock = symbol WHERE close_price IS NOT NULL
), pairs AS (
    SELECT a.stock, b.stock AS peer, corr(a.close_price, b.close_price) AS close_corr, count(*) AS num_pairs
    FROM bars a JOIN bars b ON a.trade_date = b.trade_date AND a.stock <> b.stock
    GROUP BY a.stock, b.stock
    HAVING min(a.close_price) < max(a.close_price) AND min(b.close_price) < max(b.close_price)
)
SELECT stock, peer,
       (row_number() OVER (PARTITION BY stock ORDER BY round(close_corr, 9) DESC, peer))::INT AS rank_no,
       close_corr, num_pairs
FROM pairs WHERE num_pairs >= 100 AND round(close_corr, 9) < 1 QUALIFY rank_no <= 25
"""

RECENT_CLOSES = f"""
SELECT stock, trade_date, close_price FROM {DAILY_BARS} QUALIFY trade_date >= max(trade_date) OVER () - 60
"""

PERIOD_GROWTH = f"""
SELECT stock, min(trade_date) AS start_date, max(trade_date) AS end_date,
       arg_min(close_price, trade_date) AS first_close, arg_max(close_price, trade_date) AS last_close,
       (last_close - first_close) / nullif(first_close, 0) AS growth_rate
FROM {BARS_SINCE_2020} WHERE close_price IS NOT NULL GROUP BY stock
"""
