"""DuckDB reference queries for the data quality audits."""

from marketloom.plans.common_sql import (
    DAILY_BARS,
    DESCRIBE_X,
    LISTED_DOWNLOADS,
    PRICES_SINCE_2020,
)

STOCK_COVERAGE = """
SELECT stock, count(*) AS num_records, count(DISTINCT trade_date) AS num_dates, min(trade_date) AS first_date,
       max(trade_date) AS last_date, min(close_price) AS min_close, max(close_price) AS max_close,
       count(*) - count(open_price) AS null_opens, count(*) FILTER (open_price < 0) AS negative_opens
FROM price_history GROUP BY stock
"""

DAILY_COVERAGE = """
SELECT trade_date, strftime(trade_date, '%Y-%m-%d') AS date_text, count(*) AS num_records,
       count(DISTINCT stock) AS num_stocks, num_records <> num_stocks AS has_repeats
FROM price_history GROUP BY trade_date
"""

EXCHANGE_COVERAGE = """
SELECT se,
       (SELECT count(*) FROM tickers t WHERE t.se = e.se) AS num_listed,
       (SELECT count(DISTINCT stock) FROM price_history p WHERE p.se = e.se) AS num_priced,
       (SELECT count(*) FROM tickers t
        WHERE t.se = e.se AND symbol NOT IN (SELECT stock FROM price_history)) AS num_unpriced,
       (SELECT count(*) FROM price_history p WHERE p.se = e.se) AS num_records
FROM (SELECT se FROM tickers UNION SELECT se FROM price_history) e
"""

RATING_COVERAGE = """
SELECT stock, count(*) AS num_records, count(DISTINCT firm) AS num_firms, min(recom_date) AS first_rating,
       max(recom_date) AS last_rating
FROM analyst_ratings GROUP BY stock
"""

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, num_rows - filled AS num_nulls, num_rows
    FROM (UNPIVOT (SELECT count(*) AS num_rows, count(COLUMNS(*)) FROM {table})
          ON COLUMNS(* EXCLUDE (num_rows)) INTO NAME column_name VALUE filled)
    WHERE filled < num_rows
    """ for table in ("price_history", "tickers", "analyst_ratings"))

ROWS_WITHOUT_OPEN = "SELECT * FROM price_history WHERE open_price IS NULL"

LOAD_CALENDAR = """
SELECT timezone('America/New_York', refresh_date)::DATE AS load_day, isodow(load_day) <= 5 AS is_weekday,
       count(*) AS num_records, max(trade_date) AS latest_trade_date
FROM price_history GROUP BY load_day
"""

NEGATIVE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS num_negative, count(DISTINCT stock) AS num_stocks
    FROM price_history WHERE {column} < 0
    """ for column in ("open_price", "high_price", "low_price", "close_price", "volume")
)

GRAIN_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS num_rows, count(*) AS num_keys,
           count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
           num_rows = num_keys AS is_unique
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})
    """
    for table, key in (
        ("price_history", "stock, trade_date"),
        ("price_feed", "symbol, trade_date"),
        ("analyst_ratings", "stock, recom_date, firm"),
        ("tickers", "symbol"),
        ("index_members", "symbol"),
    )
)

DUPLICATE_BARS = f"""
SELECT * EXCLUDE (refresh_date, staged), count(*) FILTER (NOT staged) AS in_history,
       count(*) FILTER (staged) AS in_stage, count(*) AS num_copies
FROM (SELECT *, false AS staged FROM price_history UNION ALL SELECT *, true FROM {LISTED_DOWNLOADS})
GROUP BY ALL HAVING count(*) > 1
"""

MISSING_BARS = """
WITH steps AS (
    SELECT stock, lag(trade_date) OVER (PARTITION BY stock ORDER BY trade_date) AS last_before,
           trade_date AS first_after
    FROM (SELECT DISTINCT stock, trade_date FROM price_history)
)
SELECT steps.*, count(*)::INT AS days_missing
FROM steps JOIN (SELECT DISTINCT trade_date FROM price_history) ON last_before < trade_date AND trade_date < first_after
GROUP BY ALL
"""

_PRICE_JUMP_PREDICATE = "({0} / {1} >= 1.8 OR {1} / {0} >= 1.8)"

PRICE_JUMPS = f"""
WITH closes AS (
    SELECT stock, trade_date, lag(close_price, 2) OVER series AS a, lag(close_price) OVER series AS b,
           close_price AS c, lead(close_price) OVER series AS d
    FROM {DAILY_BARS} WHERE close_price > 0 WINDOW series AS (PARTITION BY stock ORDER BY trade_date)
)
SELECT stock, trade_date, b AS previous_close, c AS close_price, c / b AS ratio, {_PRICE_JUMP_PREDICATE.format("b", "d")} AS lasts
FROM closes
WHERE {_PRICE_JUMP_PREDICATE.format("b", "c")}
  AND (a IS NULL OR NOT {_PRICE_JUMP_PREDICATE.format("a", "b")} OR {_PRICE_JUMP_PREDICATE.format("a", "c")})
"""

PRICE_DESCRIBE = f"""
SELECT 'close_price' AS column_name, {DESCRIBE_X} FROM (SELECT close_price AS x FROM price_history)
UNION ALL SELECT 'volume', {DESCRIBE_X} FROM (SELECT volume::DOUBLE AS x FROM price_history)
UNION ALL SELECT 'trade_date', {DESCRIBE_X} FROM (SELECT epoch(trade_date) / 86400 AS x FROM price_history)
"""

HISTORY_LENGTH_HISTOGRAM = f"""
WITH lengths AS (
    SELECT unnest(['num_records', 'num_dates']) AS measure, unnest([count(*), count(DISTINCT trade_date)]) AS v
    FROM {PRICES_SINCE_2020} GROUP BY stock
), bins AS (
    SELECT measure, min(v) AS lo, max(v) AS hi, unnest(range(1, 31))::INT AS bin_no FROM lengths GROUP BY measure
)
SELECT measure, bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_start, lo + bin_no * (hi - lo) / 30 AS bin_end,
       count(*) FILTER (bin_no = CASE WHEN lo = hi THEN 1 WHEN v = hi THEN 30
                                      ELSE 30 * (v - lo) // (hi - lo) + 1 END) AS num_stocks
FROM bins JOIN lengths USING (measure) GROUP BY measure, bin_no, lo, hi
"""
