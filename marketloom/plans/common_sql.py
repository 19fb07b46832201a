"""DuckDB SQL fragments shared by the reference queries."""

PRICES_SINCE_2020 = (
    "(SELECT * FROM price_history WHERE trade_date >= DATE '2020-01-01')"
)

DAILY_BARS = """(
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY refresh_date DESC) = 1
)"""

BARS_SINCE_2020 = f"(SELECT * FROM {DAILY_BARS} WHERE trade_date >= DATE '2020-01-01')"

HAS_NO_NULL = "(open_price + high_price + low_price + close_price + volume) IS NOT NULL"

LOAD_TIME = "TIMESTAMPTZ '2022-03-05 01:30:00+00'"

LISTED_DOWNLOADS = """(
    SELECT trade_date,
           if(isfinite(open_price), open_price, NULL) AS open_price,
           if(isfinite(high_price), high_price, NULL) AS high_price,
           if(isfinite(low_price), low_price, NULL) AS low_price,
           if(isfinite(close_price), close_price, NULL) AS close_price,
           volume, se, symbol AS stock, fetched_at AS refresh_date
    FROM price_feed JOIN tickers USING (symbol)
    WHERE trade_date IS NOT NULL AND se IN ('NASDAQ', 'NYSE')
)"""

GRADE_SCORE = """CASE
    WHEN to_grade IN ('Strong Buy', 'Top Pick') THEN 3
    WHEN to_grade IN ('Buy', 'Market Outperform', 'Long-Term Buy') THEN 2
    WHEN to_grade IN ('Outperform', 'Overweight', 'Positive', 'Accumulate') THEN 1
    WHEN to_grade IN ('Neutral', 'Hold', 'Market Perform', 'Equal-Weight', 'Equal-weight', 'In-Line',
                      'Sector Perform', 'Perform', 'Sector Weight', 'Peer Perform', 'Mixed', 'Hold Neutral',
                      'Average') THEN 0
    WHEN to_grade IN ('Underperform', 'Underweight') THEN -1
    WHEN to_grade IN ('Reduce', 'Negative') THEN -2
    WHEN to_grade = 'Sell' THEN -3
END"""

# Summary statistics of a column named x.
DESCRIBE_X = """
    count(x) AS num_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
"""

# Least-squares regression of close_price on a column named x.
LINEAR_FIT_ON_X = """
    CASE WHEN regr_sxx(close_price, x) > 0 AND min(close_price) < max(close_price)
         THEN least(regr_r2(close_price, x), 1) END AS r_squared,
    CASE WHEN regr_sxx(close_price, x) > 0
         THEN if(min(close_price) < max(close_price), regr_slope(close_price, x), 0) END AS coef,
    r_squared * coef AS wt_coef
"""

# Two-sided t-test p-value from columns named r_squared and df. See Abramowitz and Stegun, 26.7.3 and 26.7.4.
SLOPE_P_VALUE = """CASE
    WHEN df < 1 THEN NULL
    WHEN r_squared > 1 - 1e-15 THEN 0
    ELSE 1 - df % 2 * 2 / pi() * asin(sqrt(r_squared)) - sqrt(r_squared / pi()) * coalesce(list_sum(
        list_transform(range(df % 2, df - 1, 2),
                       lambda j: exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) * pow(1 - r_squared, j / 2))), 0)
END"""
