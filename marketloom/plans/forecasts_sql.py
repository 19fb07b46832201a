"""DuckDB SQL queries for forecast inputs and calendars. The forecasts themselves are covered by accuracy tests."""

from marketloom.plans.common_sql import BARS_SINCE_2020

FORECAST_INPUT = f"SELECT stock, trade_date AS ds, close_price AS y FROM {BARS_SINCE_2020} WHERE y IS NOT NULL"

FUTURE_FRAME = """
WITH later AS (
    SELECT stock, max(trade_date) + unnest(range(1, 140))::INT AS ds FROM price_history GROUP BY stock
)
SELECT DISTINCT stock, unnest(['D', 'B']) AS freq, trade_date AS ds, 0 AS step_no FROM price_history
UNION ALL
SELECT stock, 'D', ds, (row_number() OVER (PARTITION BY stock ORDER BY ds))::INT AS step_no
FROM later QUALIFY step_no <= 60
UNION ALL
SELECT stock, 'B', ds, (row_number() OVER (PARTITION BY stock ORDER BY ds))::INT AS step_no
FROM later WHERE isodow(ds) <= 5 QUALIFY step_no <= 90
"""
