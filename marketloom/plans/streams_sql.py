"""Expected final results of the streaming jobs, as DuckDB SQL over the full input."""

from marketloom.plans.common_sql import LISTED_DOWNLOADS
from marketloom.plans.trend_sql import FITTED_RUNS, RUN_WINDOW_COLUMNS

NEW_BARS = f"""
SELECT * FROM {LISTED_DOWNLOADS} ANTI JOIN price_history USING (stock, trade_date)
QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY refresh_date) = 1
"""

HISTORY_AFTER_LOADS = (
    f"SELECT * FROM price_history UNION ALL SELECT * FROM ({NEW_BARS})"
)

TREND_AFTER_LOADS = f"""
WITH history AS ({HISTORY_AFTER_LOADS}),
runs AS (SELECT {RUN_WINDOW_COLUMNS} FROM (SELECT max(trade_date) + 1 AS as_of FROM history))
SELECT * FROM ({FITTED_RUNS})
"""

FEED_COMPLETENESS = """
WITH arrivals AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY trade_date, symbol) AS first_seen
    FROM price_feed WHERE trade_date IS NOT NULL
)
SELECT trade_date, count(*) AS num_rows, count(DISTINCT symbol) AS num_symbols,
       count(DISTINCT symbol) FILTER (timezone('America/New_York', first_seen)::DATE > trade_date) AS num_late,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM arrivals GROUP BY trade_date
"""
