"""Trend model results in DuckDB SQL. Each run is cleaned and fitted independently from its raw rows."""

from marketloom.plans.common_sql import HAS_NO_NULL, LINEAR_FIT_ON_X, SLOPE_P_VALUE

# The next two queries expect a `history` table and a `runs` table with model_date, first_day and last_day.
CLEANED_RUNS = f"""
WITH windowed AS (
    SELECT model_date, history.* FROM runs JOIN history ON trade_date BETWEEN first_day AND last_day
), passed AS (
    SELECT model_date FROM (SELECT model_date, trade_date, count(*) AS n FROM windowed GROUP BY ALL)
    GROUP BY model_date HAVING arg_max(n, trade_date) > 5
), sound AS (
    SELECT * FROM windowed SEMI JOIN passed USING (model_date) WHERE {HAS_NO_NULL}
    QUALIFY min(close_price) OVER (PARTITION BY model_date, stock) >= 0
), active AS (
    SELECT * FROM sound
    QUALIFY max(trade_date) OVER (PARTITION BY model_date, stock) = max(trade_date) OVER (PARTITION BY model_date)
)
SELECT active.*,
       row_number() OVER (PARTITION BY model_date, stock ORDER BY trade_date, refresh_date) AS date_order,
       company_name, country, ipo_year, sector, industry
FROM active LEFT JOIN tickers ON stock = symbol
"""

FITTED_RUNS = f"""
WITH fits AS (
    SELECT model_date, stock, company_name, industry, {LINEAR_FIT_ON_X}, count(*) - 2 AS df,
           min(trade_date) AS start_date, max(trade_date) AS end_date,
           arg_min(close_price, x) AS start_price, arg_max(close_price, x) AS end_price,
           count(DISTINCT trade_date) AS num_records_dist
    FROM (SELECT *, date_order AS x FROM ({CLEANED_RUNS}))
    GROUP BY model_date, stock, company_name, industry
)
SELECT model_date, stock, company_name, industry, r_squared, coef,
       {SLOPE_P_VALUE} AS p_values,
       wt_coef, start_date, end_date, start_price, end_price, num_records_dist,
       (end_price - start_price) / nullif(start_price, 0) AS growth_rate
FROM fits
"""

# Defines a run at 01:30 UTC for each date in the `as_of` column, with a window ending on that date.
RUN_WINDOW_COLUMNS = "to_timestamp(epoch(as_of) + 5400) AS model_date, as_of - 60 AS first_day, as_of AS last_day"

_LATEST_RUN = f"""
WITH history AS (FROM price_history), runs AS (SELECT {RUN_WINDOW_COLUMNS} FROM (SELECT DATE '2022-02-08' AS as_of))
"""

CLEAN_PRICE_WINDOW = (
    f"{_LATEST_RUN} SELECT * EXCLUDE (model_date) FROM ({CLEANED_RUNS})"
)

TREND_REPORT = f"{_LATEST_RUN} SELECT * FROM ({FITTED_RUNS})"

LAST_TWO_RUNS = f"""
WITH history AS (FROM price_history),
runs AS (SELECT {RUN_WINDOW_COLUMNS} FROM (VALUES (DATE '2022-02-05'), (DATE '2022-02-08')) days (as_of))
SELECT * FROM ({FITTED_RUNS})
"""

TREND_RUN_BACKFILL = f"""
WITH history AS (FROM price_history), nights AS (
    SELECT range::DATE AS as_of FROM range(DATE '2021-09-01', DATE '2022-02-09', INTERVAL 1 DAY)
    WHERE isodow(as_of) BETWEEN 2 AND 6
), runs AS (SELECT * REPLACE (last_day - 1 AS last_day) FROM (SELECT {RUN_WINDOW_COLUMNS} FROM nights))
SELECT * FROM ({FITTED_RUNS})
"""

LAST_60_DAYS = "SELECT * FROM price_history WHERE trade_date BETWEEN DATE '2021-12-10' AND DATE '2022-02-08'"

COMPLETENESS_CHECK = f"""
WITH latest AS (
    SELECT max(trade_date) AS latest_date, count(*) AS num_rows, count(DISTINCT stock) AS num_stocks
    FROM ({LAST_60_DAYS} QUALIFY trade_date = max(trade_date) OVER ())
)
SELECT min_rows::BIGINT AS min_rows, latest.*, num_rows > min_rows AS passed
FROM (VALUES (5000), (5)) thresholds (min_rows), latest
"""

EXCLUDED_STOCKS = f"""
WITH recent AS ({LAST_60_DAYS}),
complete AS (SELECT * FROM recent WHERE {HAS_NO_NULL}),
sound AS (SELECT * FROM complete QUALIFY min(close_price) OVER (PARTITION BY stock) >= 0),
active AS (SELECT * FROM sound QUALIFY trade_date = max(trade_date) OVER ())
SELECT stock,
       CASE WHEN stock NOT IN (SELECT stock FROM recent) THEN 'no_recent_rows'
            WHEN stock NOT IN (SELECT stock FROM complete) THEN 'only_nulls'
            WHEN stock NOT IN (SELECT stock FROM sound) THEN 'negative_close'
            ELSE 'inactive' END AS reason,
       last_date, (SELECT count(*) FROM recent WHERE recent.stock = stocks.stock) AS window_rows
FROM (SELECT stock, max(trade_date) AS last_date FROM price_history GROUP BY stock) stocks
WHERE stock NOT IN (SELECT stock FROM active)
"""

NEVER_NEGATIVE_PRICES = """
SELECT * FROM price_history WHERE stock NOT IN (SELECT stock FROM price_history WHERE close_price < 0)
"""

ACTIVE_STOCK_PRICES = """
SELECT * FROM price_history QUALIFY max(trade_date) OVER (PARTITION BY stock) = max(trade_date) OVER ()
"""

RECENTLY_TRADED_PRICES = """
SELECT * FROM price_history QUALIFY max(trade_date) OVER (PARTITION BY stock) >= DATE '2022-02-01'
"""

# Ranks the `fits` table by score and by R-squared, before any top-N limit is applied.
SCORE_AND_FIT_RANKINGS = """(
    SELECT 'wt_coef' AS list_name,
           (row_number() OVER (ORDER BY round(wt_coef, 9) DESC, stock))::INT AS rank_no, *
    FROM fits
    UNION ALL
    SELECT 'r_squared', (row_number() OVER (ORDER BY round(r_squared, 9) DESC, stock))::INT, *
    FROM fits WHERE coef > 0
)"""

GROWTH_TOPLIST = f"""
WITH fits AS (
    SELECT stock, company_name, industry, r_squared, coef, wt_coef, start_price, end_price, growth_rate
    FROM ({TREND_REPORT}) WHERE r_squared >= 0.8
)
SELECT * FROM {SCORE_AND_FIT_RANKINGS} WHERE rank_no <= 20
"""

TOPLIST_INDUSTRY_MIX = f"""
SELECT list_name, industry, count(*) AS num_stocks FROM ({GROWTH_TOPLIST}) WHERE industry IS NOT NULL GROUP BY ALL
"""
