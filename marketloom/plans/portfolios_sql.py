"""DuckDB SQL queries for long-term trends, rankings and portfolios."""

from marketloom.plans.common_sql import (
    DAILY_BARS,
    DESCRIBE_X,
    HAS_NO_NULL,
    LINEAR_FIT_ON_X,
    PRICES_SINCE_2020,
    SLOPE_P_VALUE,
)
from marketloom.plans.loads_sql import with_nightly_loads
from marketloom.plans.series_sql import PRICE_INDICATORS
from marketloom.plans.trend_sql import SCORE_AND_FIT_RANKINGS

# Requires a table or CTE named `history`.
_FITS_BY_TRADING_DAY = f"""(
    SELECT stock, {LINEAR_FIT_ON_X}, min(trade_date) AS start_date, max(trade_date) AS end_date,
           first(close_price ORDER BY x, refresh_date) FILTER (close_price IS NOT NULL) AS start_price,
           last(close_price ORDER BY x, refresh_date) FILTER (close_price IS NOT NULL) AS end_price,
           count(*) AS num_records, max(x) AS num_dates
    FROM (SELECT *, dense_rank() OVER (PARTITION BY stock ORDER BY trade_date) AS x FROM history)
    GROUP BY stock
)"""

HISTORY_TREND_FITS = f"""
WITH history AS {PRICES_SINCE_2020}
SELECT stock, company_name, sector, industry, se, fits.* EXCLUDE (stock)
FROM {_FITS_BY_TRADING_DAY} fits LEFT JOIN tickers ON stock = symbol
"""

_ACTIVE_FITS = f"""(
    WITH history AS (
        SELECT * FROM {PRICES_SINCE_2020} WHERE {HAS_NO_NULL}
        QUALIFY min(close_price) OVER (PARTITION BY stock) >= 0
            AND max(trade_date) OVER (PARTITION BY stock) >= DATE '2022-02-01'
    )
    SELECT *, num_records - 2 AS df FROM {_FITS_BY_TRADING_DAY} WHERE r_squared IS NOT NULL
)"""

LONG_TREND_RANKING = f"""
WITH fits AS (
    SELECT stock, company_name, r_squared, coef, wt_coef, start_price, end_price, num_records
    FROM {_ACTIVE_FITS} LEFT JOIN tickers ON stock = symbol
)
SELECT * FROM {SCORE_AND_FIT_RANKINGS} WHERE rank_no <= if(list_name = 'wt_coef', 15, 10)
"""

LONG_TREND_SIGNIFICANCE = f"""
SELECT stock, r_squared, coef, num_records, {SLOPE_P_VALUE} AS p_values FROM {_ACTIVE_FITS}
"""

_LONG_FITS = f"(SELECT * FROM ({HISTORY_TREND_FITS}) WHERE num_records >= 100)"

_STEADY_STOCKS = f"""
SELECT row_number() OVER (ORDER BY round(wt_coef, 9) DESC, stock) AS rank_no, stock, company_name, sector,
       r_squared, coef, wt_coef, end_price, recent_mean_return
FROM {_LONG_FITS} LEFT JOIN (SELECT DISTINCT stock, recent_mean_return FROM ({PRICE_INDICATORS})) USING (stock)
WHERE r_squared >= 0.9
"""

WHOLE_SHARE_PORTFOLIO = f"""
SELECT *, (recent_mean_return > 0) IS TRUE AS has_momentum
FROM ({_STEADY_STOCKS} AND end_price <= 200 AND coef >= 0.05)
"""

FRACTIONAL_PORTFOLIO = (
    f"{_STEADY_STOCKS} AND end_price >= 200 AND recent_mean_return > 0"
)

_BOTH_PORTFOLIOS = f"""
SELECT (SELECT max(trade_date) FROM price_history) AS prices_through, *
FROM (
    SELECT 'whole_share' AS list_name, * EXCLUDE (has_momentum) FROM ({WHOLE_SHARE_PORTFOLIO})
    UNION ALL SELECT 'fractional', * FROM ({FRACTIONAL_PORTFOLIO})
)
"""

PORTFOLIOS_BEFORE_AND_AFTER = f"""
SELECT 1 AS run_no, * FROM ({_BOTH_PORTFOLIOS}) UNION ALL SELECT 2, * FROM {with_nightly_loads(_BOTH_PORTFOLIOS)}
"""

TOP_SECTOR_MIX = f"""
SELECT sector, count(*) AS num_stocks
FROM (SELECT * FROM {_LONG_FITS} ORDER BY round(wt_coef, 9) DESC NULLS LAST, stock LIMIT 25)
WHERE sector IS NOT NULL GROUP BY sector
"""

FIT_DISTRIBUTION = f"""
WITH fits AS {_LONG_FITS}
SELECT 'r_squared' AS measure, {DESCRIBE_X} FROM (SELECT r_squared AS x FROM fits)
UNION ALL SELECT 'coef', {DESCRIBE_X} FROM (SELECT coef AS x FROM fits)
"""

INDEX_GROWTH = f"""
SELECT row_number() OVER (ORDER BY growth_rate DESC NULLS LAST, stock) AS rank_no, *
FROM (
    SELECT stock, min(trade_date) AS start_date, max(trade_date) AS end_date,
           arg_min(close_price, trade_date) AS first_close, arg_max(close_price, trade_date) AS last_close,
           (last_close - first_close) / nullif(first_close, 0) AS growth_rate
    FROM {DAILY_BARS} SEMI JOIN index_members ON stock = symbol
    WHERE trade_date >= DATE '2021-01-01' AND trade_date < DATE '2024-03-15'
      AND open_price IS NOT NULL AND close_price IS NOT NULL
    GROUP BY stock
)
"""
