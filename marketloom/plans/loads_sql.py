"""DuckDB SQL queries for the outputs of the ingestion jobs."""

from marketloom.plans.common_sql import DAILY_BARS, LISTED_DOWNLOADS, LOAD_TIME
from marketloom.plans.trend_sql import CLEANED_RUNS

TICKER_UNIVERSE = """
WITH split AS (
    SELECT line_id, se, list_transform(
        regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS f
    FROM listing_lines
), typed AS (
    SELECT trim(f[1], ' ') AS symbol, f[2] AS company_name,
           try_cast(replace(f[3], '$', '') AS DOUBLE) AS last_sale,
           try_cast(replace(f[5], '%', '') AS DOUBLE) AS pct_change,
           try_cast(f[6] AS DOUBLE) AS market_cap, f[7] AS country,
           if(regexp_full_match(f[8], ' *[+-]?[0-9]+ *'), try_cast(f[8] AS INT), NULL) AS ipo_year,
           f[10] AS sector, f[11] AS industry, se, line_id
    FROM split WHERE len(f) = 11 AND f[1] <> 'Symbol'
)
SELECT * EXCLUDE (line_id) REPLACE (if(isfinite(last_sale), last_sale, NULL) AS last_sale,
                                    if(isfinite(pct_change), pct_change, NULL) AS pct_change)
FROM typed WHERE symbol <> '' AND market_cap >= 1000000 AND isfinite(market_cap)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY line_id DESC) = 1
"""

TICKER_CHANGES = f"""
SELECT symbol,
       CASE WHEN old.symbol IS NULL THEN 'added' WHEN new.symbol IS NULL THEN 'removed'
            WHEN old.se <> new.se THEN 'moved' ELSE 'renamed' END AS change,
       old.se AS old_se, old.company_name AS old_name, new.se AS new_se, new.company_name AS new_name
FROM tickers old FULL JOIN ({TICKER_UNIVERSE}) new USING (symbol)
WHERE old.se IS DISTINCT FROM new.se OR trim(old.company_name, ' ') IS DISTINCT FROM trim(new.company_name, ' ')
"""

TICKERS_THROUGH_CSV = "SELECT * FROM tickers"

LATEST_LANDED_BARS = f"""
SELECT * FROM {LISTED_DOWNLOADS}
QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY refresh_date DESC) = 1
"""

PRICE_BACKFILL = (
    f"SELECT * REPLACE ({LOAD_TIME} AS refresh_date) FROM ({LATEST_LANDED_BARS})"
)

DAILY_PRICE_LOAD = f"""
SELECT bars.*
FROM ({PRICE_BACKFILL}) bars, (SELECT coalesce(max(trade_date), DATE '0001-01-01') AS mark FROM price_history)
WHERE trade_date > mark AND DATE '2022-03-04' > mark
"""

NIGHTLY_LOAD_REPLAY = f"""
WITH RECURSIVE bars AS (
    SELECT stock, trade_date, make_timestamp(epoch_us(min(refresh_date))) AS landed
    FROM {LISTED_DOWNLOADS} GROUP BY ALL
), nights (clock, mark) AS (
    SELECT TIMESTAMP '2022-02-08 01:30:00', max(trade_date) FROM price_history
    UNION ALL
    SELECT clock + INTERVAL 1 DAY,
           CASE WHEN clock::DATE - 1 <= mark OR isodow(clock::DATE - 1) > 5 THEN mark
                ELSE greatest(mark, (SELECT max(trade_date) FROM bars WHERE landed <= clock)) END
    FROM nights WHERE clock < TIMESTAMP '2022-03-05'
), fresh AS (
    SELECT clock, stock, trade_date FROM nights JOIN bars ON landed <= clock AND (trade_date > mark) IS NOT FALSE
), judged AS (
    SELECT *, CASE WHEN clock::DATE - 1 <= mark THEN 'up_to_date'
                   WHEN isodow(clock::DATE - 1) > 5 THEN 'not_weekday'
                   WHEN clock NOT IN (SELECT clock FROM fresh) THEN 'no_data'
                   ELSE 'loaded' END AS status
    FROM nights
), appended AS (
    SELECT clock, stock, trade_date FROM fresh JOIN judged USING (clock) WHERE status = 'loaded'
), unseen AS (
    SELECT bars.*, appended.clock AS stored_at
    FROM bars ANTI JOIN price_history USING (stock, trade_date) LEFT JOIN appended USING (stock, trade_date)
)
SELECT make_timestamptz(epoch_us(clock)) AS run_time, clock::DATE - 1 AS local_date, mark, status,
       (SELECT count(*) FROM appended WHERE appended.clock = judged.clock) AS rows_appended,
       (SELECT count(*) FROM unseen
        WHERE landed <= clock AND trade_date <= mark AND (stored_at < clock) IS NOT TRUE) AS bars_missed
FROM judged
"""

PRICE_HISTORY_UPSERT = f"""
WITH old AS {DAILY_BARS}, changed AS (
    SELECT new.*, if(old.stock IS NULL, 'inserted', 'updated') AS merge_action
    FROM ({LATEST_LANDED_BARS}) new LEFT JOIN old ON old.stock = new.stock AND old.trade_date = new.trade_date
    WHERE old.stock IS NULL OR new.refresh_date > old.refresh_date
)
SELECT * FROM changed
UNION ALL
SELECT *, 'kept' FROM old ANTI JOIN changed USING (stock, trade_date)
"""

_JSON_NUMBER = "if(json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (doc ->> '{0}')::DOUBLE, NULL)"
_JSON_INTEGER = "if(json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '{0}' AS BIGINT), NULL)"
_LISTED_RESPONSES = """(
    SELECT symbol AS stock, pull_id, if(json_valid(payload), payload, NULL)::JSON AS doc
    FROM {table} SEMI JOIN tickers USING (symbol)
)"""
_LATEST_RESPONSE = (
    "QUALIFY row_number() OVER (PARTITION BY stock ORDER BY pull_id DESC) = 1"
)
_ENTRIES = f"""(
    SELECT * FROM (
        SELECT stock, unnest(json_extract(doc, '$[*]')) AS doc
        FROM (SELECT * FROM {_LISTED_RESPONSES} WHERE json_array_length(doc) > 0 {_LATEST_RESPONSE})
    ) WHERE json_type(doc) = 'OBJECT'
)"""

ATTRIBUTES_REFRESH = f"""
SELECT stock, doc ->> 'exchange' AS exchange_code, doc ->> 'shortName' AS short_name,
       doc ->> 'longName' AS long_name,
       {_JSON_NUMBER.format("currentPrice")} AS current_price,
       {_JSON_NUMBER.format("targetLowPrice")} AS target_low_price,
       {_JSON_NUMBER.format("targetMeanPrice")} AS target_mean_price,
       {_JSON_NUMBER.format("targetMedianPrice")} AS target_median_price,
       {_JSON_NUMBER.format("targetHighPrice")} AS target_high_price,
       doc ->> 'recommendationKey' AS recommendation, {LOAD_TIME} AS date_utc
FROM {_LISTED_RESPONSES.format(table="quote_payloads")}
WHERE list_has_all(json_keys(doc), ['exchange', 'shortName', 'longName', 'currentPrice', 'targetLowPrice',
                   'targetMeanPrice', 'targetMedianPrice', 'targetHighPrice', 'recommendationKey'])
{_LATEST_RESPONSE}
"""

RATINGS_REFRESH = f"""
SELECT try_strptime(doc ->> 'Date', '%Y-%m-%d %H:%M:%S') AS recom_date, doc ->> 'Firm' AS firm,
       doc ->> 'To Grade' AS to_grade, doc ->> 'From Grade' AS from_grade, doc ->> 'Action' AS rating_action,
       stock, {LOAD_TIME} AS refresh_date
FROM {_ENTRIES.format(table="rating_payloads")}
WHERE strftime(recom_date, '%Y-%m-%d %H:%M:%S') = (doc ->> 'Date')
"""

HOLDERS_REFRESH = f"""
SELECT doc ->> 'Holder' AS holder, {_JSON_INTEGER.format("Shares")} AS shares,
       if(try_cast(doc ->> 'Date Reported' AS DATE)::VARCHAR = (doc ->> 'Date Reported'),
          try_cast(doc ->> 'Date Reported' AS DATE), NULL) AS date_reported,
       {_JSON_NUMBER.format("% Out")} AS perc_out, {_JSON_INTEGER.format("Value")} AS holding_value,
       stock, {LOAD_TIME} AS refresh_date
FROM {_ENTRIES.format(table="holder_payloads")}
"""

HOLDER_FIELD_PROFILE = f"""
SELECT field_name, translate(field_name, ' %', '') AS column_name, count(*) AS num_present,
       count(*) FILTER (json_type(doc, '$."' || field_name || '"') <> 'NULL') AS num_filled,
       num_filled > 0 AS is_kept
FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM {_ENTRIES.format(table="holder_payloads")})
GROUP BY field_name
"""

MISSING_RESPONSE_SYMBOLS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, symbol, count(pull_id) AS num_pulls
    FROM tickers LEFT JOIN {kind}_payloads USING (symbol)
    WHERE symbol NOT IN (SELECT stock FROM {valid_responses}) GROUP BY symbol
    """
    for kind, valid_responses in (
        ("quote", f"({ATTRIBUTES_REFRESH})"),
        (
            "rating",
            f"{_LISTED_RESPONSES.format(table='rating_payloads')} WHERE json_array_length(doc) > 0",
        ),
        (
            "holder",
            f"{_LISTED_RESPONSES.format(table='holder_payloads')} WHERE json_array_length(doc) > 0",
        ),
    )
)

NIGHTLY_TABLE_SIZES = f"""
WITH staged AS ({DAILY_PRICE_LOAD}),
history AS (SELECT * FROM price_history UNION ALL SELECT * FROM staged),
runs AS (SELECT {LOAD_TIME} AS model_date, DATE '2022-03-05' - 60 AS first_day, DATE '2022-03-05' AS last_day),
cleaned AS ({CLEANED_RUNS})
SELECT 'price_stage' AS table_name, count(*) AS num_rows, count(DISTINCT stock) AS num_stocks FROM staged
UNION ALL SELECT 'prices', count(*), count(DISTINCT stock) FROM history
UNION ALL SELECT 'attributes', count(*), count(DISTINCT stock) FROM ({ATTRIBUTES_REFRESH})
UNION ALL SELECT 'ratings', count(*), count(DISTINCT stock) FROM ({RATINGS_REFRESH})
UNION ALL SELECT 'holders', count(*), count(DISTINCT stock) FROM ({HOLDERS_REFRESH})
UNION ALL SELECT 'clean_prices', count(*), count(DISTINCT stock) FROM cleaned
UNION ALL SELECT 'trend_runs', count(DISTINCT stock), count(DISTINCT stock) FROM cleaned
"""

_RATING_MATCH_CONDITION = " AND ".join(
    f"night.{col_name} IS NOT DISTINCT FROM old.{col_name}"
    for col_name in ("stock", "recom_date", "firm", "to_grade")
)

MERGED_RATINGS = f"""
SELECT *, 'kept' AS merge_action FROM analyst_ratings
UNION ALL
SELECT *, 'inserted' FROM ({RATINGS_REFRESH}) night ANTI JOIN analyst_ratings old ON {_RATING_MATCH_CONDITION}
QUALIFY row_number() OVER (PARTITION BY stock, recom_date, firm, to_grade ORDER BY from_grade, rating_action) = 1
"""


def with_nightly_loads(query: str) -> str:
    """Rewrite a query to read the price and rating histories with the nightly loads applied."""
    rewritten_query = query.replace("price_history", "loaded_prices").replace(
        "analyst_ratings", "loaded_ratings"
    )
    return f"""(
        WITH loaded_prices AS (SELECT * FROM price_history UNION ALL SELECT * FROM ({DAILY_PRICE_LOAD})),
        loaded_ratings AS ({MERGED_RATINGS})
        SELECT * FROM ({rewritten_query})
    )"""
