"""DuckDB SQL queries for the dashboard tables."""

from marketloom.plans.common_sql import DAILY_BARS, LOAD_TIME
from marketloom.plans.consensus_sql import MONTHLY_CONSENSUS
from marketloom.plans.loads_sql import (
    ATTRIBUTES_REFRESH,
    HOLDERS_REFRESH,
    with_nightly_loads,
)
from marketloom.plans.trend_sql import LAST_TWO_RUNS, TREND_RUN_BACKFILL

_SCREEN_PREDICATE = "(r_squared >= 0.8 AND coef >= 0 AND growth_rate >= 0)"
_LAST_360_DAYS = "trade_date BETWEEN DATE '2022-02-08' - 360 AND DATE '2022-02-08'"

_DISPLAYED_RUNS = f"""(
    SELECT model_date, stock, left(company_name, 50) AS company_name,
           left(coalesce(industry, 'Not Available'), 30) AS industry,
           round_even(COLUMNS(['r_squared', 'coef', 'p_values', 'start_price', 'end_price', 'growth_rate'])
                      * 100, 0) / 100,
           wt_coef
    FROM ({LAST_TWO_RUNS})
)"""

LATEST_MODEL_RUN = (
    f"SELECT * FROM ({LAST_TWO_RUNS}) QUALIFY model_date = max(model_date) OVER ()"
)

MODEL_VIEW = f"""
SELECT model_date, row_number() OVER (ORDER BY round(wt_coef, 9) DESC NULLS LAST, stock) AS rank_no,
       * EXCLUDE (model_date)
FROM (SELECT * FROM {_DISPLAYED_RUNS} QUALIFY model_date = max(model_date) OVER ())
"""

SCREENER = f"""
SELECT (place + 9) // 10 AS page_no, place AS rank_no, stock, company_name, industry, r_squared, coef,
       start_price, end_price, growth_rate
FROM (SELECT *, row_number() OVER (ORDER BY rank_no) AS place FROM ({MODEL_VIEW}) WHERE {_SCREEN_PREDICATE})
"""

SCREENER_PAGE = f"SELECT * FROM ({SCREENER}) WHERE page_no = 1"

SCATTER_CLASSES = f"""
SELECT stock, r_squared, coef,
       CASE WHEN stock = 'ZORQ' THEN 'picked' WHEN {_SCREEN_PREDICATE} THEN 'screened' ELSE 'other' END AS point_class,
       CASE point_class WHEN 'picked' THEN 'red' WHEN 'screened' THEN 'blue' ELSE 'grey' END AS marker_color,
       if(point_class = 'picked', 20, 10) AS marker_size
FROM ({MODEL_VIEW}) WHERE coef > -5 AND coef <= 10 AND growth_rate < 2
"""

SCREENER_CHANGES = f"""
SELECT stock,
       CASE WHEN count(*) FILTER (passes) = 2 THEN 'stayed'
            WHEN count(*) FILTER (passes AND is_latest) = 1 THEN 'entered' ELSE 'left' END AS movement,
       max(wt_coef) FILTER (NOT is_latest) AS previous_wt_coef, max(wt_coef) FILTER (is_latest) AS latest_wt_coef
FROM (
    SELECT *, {_SCREEN_PREDICATE} AS passes, model_date = TIMESTAMPTZ '2022-02-08 01:30:00+00' AS is_latest
    FROM {_DISPLAYED_RUNS}
)
GROUP BY stock HAVING bool_or(passes)
"""

SCREENER_BACKTEST = f"""
WITH picks AS (
    SELECT model_date, make_timestamp(epoch_us(model_date))::DATE AS run_day, stock, {_SCREEN_PREDICATE} IS TRUE AS is_screened
    FROM (
        SELECT model_date, stock, round_even(COLUMNS(['r_squared', 'coef', 'growth_rate']) * 100, 0) / 100
        FROM ({TREND_RUN_BACKFILL})
    )
), held AS (
    SELECT model_date, is_screened,
           arg_min(close_price, trade_date) AS bought, arg_max(close_price, trade_date) AS sold,
           if(count(close_price) > 1 AND bought > 0 AND sold >= 0, (sold - bought) / bought, NULL) AS growth
    FROM picks LEFT JOIN {DAILY_BARS} bars ON bars.stock = picks.stock AND trade_date BETWEEN run_day AND run_day + 30
    GROUP BY model_date, is_screened, picks.stock
)
SELECT model_date, is_screened, count(*) AS num_stocks, count(growth) AS num_measured,
       avg((growth > 0)::INT) AS rise_rate, avg(growth) AS avg_growth_rate
FROM held GROUP BY model_date, is_screened
"""

_LATEST_CONSENSUS = f"SELECT * FROM ({MONTHLY_CONSENSUS}) QUALIFY recom_month = max(recom_month) OVER (PARTITION BY stock)"

_OWNERSHIP = f"""
SELECT stock, count(DISTINCT holder) AS num_holders, sum(perc_out) AS held_share
FROM (SELECT DISTINCT * FROM ({HOLDERS_REFRESH})) GROUP BY stock
"""

SCREENER_ANALYST_VIEW = f"""
WITH opinion AS ({_LATEST_CONSENSUS}), ownership AS ({_OWNERSHIP})
SELECT rank_no, stock, r_squared, coef, recom_month, num_firms, grade_cat, current_price, target_mean_price,
       (target_mean_price - current_price) / nullif(current_price, 0) AS target_upside,
       coalesce(num_holders, 0) AS num_holders, held_share
FROM ({SCREENER}) LEFT JOIN opinion USING (stock) LEFT JOIN ({ATTRIBUTES_REFRESH}) USING (stock)
LEFT JOIN ownership USING (stock)
"""

DATA_FRESHNESS = f"""
SELECT model_date, count(*) AS num_rows, count(DISTINCT stock) AS num_stocks, max(end_date) AS model_price_date,
       model_date = max(model_date) OVER () AS is_latest,
       (SELECT max(trade_date) FROM price_history) AS latest_price_date
FROM ({LAST_TWO_RUNS}) GROUP BY model_date
"""

PRICE_PANEL = f"""
SELECT stock, trade_date, close_price, round_even(close_price, 0) AS close_rounded,
       trade_date >= max(trade_date) OVER () - 60 AS in_last_60
FROM {DAILY_BARS} WHERE {_LAST_360_DAYS}
"""

LAST_360_DAYS = f"SELECT * FROM price_history WHERE {_LAST_360_DAYS}"

STOCK_OPTIONS = f"SELECT DISTINCT stock FROM ({LAST_360_DAYS})"

_POST_NIGHTLY_VIEW = with_nightly_loads(MODEL_VIEW.replace("2022-02-08", "2022-03-05"))
_POST_NIGHTLY_PANEL = with_nightly_loads(
    PRICE_PANEL.replace("2022-02-08", "2022-03-05")
)

PUBLISHED_STOCKS = f"""
WITH bars AS (SELECT stock, count(*) AS year, count(*) FILTER (in_last_60) AS recent FROM {_POST_NIGHTLY_PANEL} GROUP BY stock)
SELECT model_date, rank_no, stock, r_squared, coef, growth_rate, {_SCREEN_PREDICATE} IS TRUE AS passed,
       coalesce(year, 0) AS panel_bars, coalesce(recent, 0) AS recent_bars, recom_month, grade_cat,
       (target_mean_price - current_price) / nullif(current_price, 0) AS target_upside,
       coalesce(num_holders, 0) AS num_holders, held_share
FROM {_POST_NIGHTLY_VIEW} LEFT JOIN bars USING (stock) LEFT JOIN {with_nightly_loads(_LATEST_CONSENSUS)} USING (stock)
LEFT JOIN ({ATTRIBUTES_REFRESH}) USING (stock) LEFT JOIN ({_OWNERSHIP}) USING (stock)
WHERE model_date = {LOAD_TIME}
"""
