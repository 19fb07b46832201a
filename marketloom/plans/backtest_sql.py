"""DuckDB reference queries for the analyst rating backtest."""

from marketloom.plans.common_sql import DAILY_BARS, DESCRIBE_X
from marketloom.plans.series_sql import LOCAL_LINEAR_FITS

RATING_PRICE_WINDOW = f"""
WITH ratings AS (
    SELECT DISTINCT stock, recom_date, (recom_date + INTERVAL 1 MONTH)::DATE AS recom_end_date, firm, to_grade
    FROM analyst_ratings WHERE firm IS NOT NULL AND to_grade IS NOT NULL
)
SELECT ratings.*, se, trade_date, open_price, close_price,
       min(trade_date) OVER rating AS period_start, max(trade_date) OVER rating AS period_end
FROM ratings JOIN {DAILY_BARS} USING (stock)
WHERE open_price IS NOT NULL AND trade_date BETWEEN recom_date::DATE AND recom_end_date
WINDOW rating AS (PARTITION BY stock, recom_date, firm, to_grade)
"""

RATING_OUTCOMES = f"""
SELECT se, stock, recom_date, recom_end_date, firm, to_grade,
       min(trade_date) AS period_start, max(trade_date) AS period_end,
       arg_min_null(close_price, trade_date) AS start_price, arg_max_null(close_price, trade_date) AS end_price,
       if(start_price > 0 AND end_price >= 0, (end_price - start_price) / start_price, NULL) AS growth_rate,
       if(growth_rate > 0, 1, 0) AS pos_growth
FROM ({RATING_PRICE_WINDOW}) GROUP BY se, stock, recom_date, recom_end_date, firm, to_grade
"""

_MAIN_OUTCOMES = f"(SELECT * FROM ({RATING_OUTCOMES}) WHERE to_grade IN ('Buy', 'Neutral', 'Hold', 'Sell'))"
_RISE_AGGS = (
    "count(*) FILTER (growth_rate > 0) AS num_rises, num_rises / count(*) AS rise_rate"
)

ACCURACY_BY_GRADE = f"""
SELECT (row_number() OVER (ORDER BY num_recommends DESC, to_grade))::INT AS rank_no, *
FROM (SELECT to_grade, count(*) AS num_recommends, {_RISE_AGGS} FROM ({RATING_OUTCOMES}) GROUP BY to_grade)
WHERE num_recommends >= 100
"""

BUY_ACCURACY_BY_FIRM = f"""
SELECT (row_number() OVER (ORDER BY rise_rate DESC, firm))::INT AS rank_no, *
FROM (
    SELECT firm, count(*) AS num_recommends, {_RISE_AGGS}
    FROM ({RATING_OUTCOMES}) WHERE to_grade = 'Buy' GROUP BY firm
) WHERE num_recommends > 100
"""

SELL_ACCURACY_BY_FIRM = f"""
SELECT (row_number() OVER (ORDER BY fall_rate DESC, firm))::INT AS rank_no, *
FROM (
    SELECT firm, count(*) AS num_recommends, count(*) FILTER (growth_rate < 0) AS num_falls,
           num_falls / num_recommends AS fall_rate
    FROM ({RATING_OUTCOMES}) WHERE to_grade = 'Sell' GROUP BY firm
) WHERE num_recommends >= 30 QUALIFY rank_no <= 20
"""

FIRM_SCORECARD = f"""
SELECT firm, to_grade, count(*) AS num_recommends, avg(pos_growth) AS rise_rate, {DESCRIBE_X}
FROM (SELECT *, growth_rate AS x FROM {_MAIN_OUTCOMES}) GROUP BY firm, to_grade
"""

ACCURACY_BY_EXCHANGE = f"""
SELECT to_grade, se, count(*) AS num_records, {_RISE_AGGS}, avg(growth_rate) AS avg_growth_rate,
       (sum(count(*)) OVER (PARTITION BY to_grade))::BIGINT AS grade_total
FROM ({RATING_OUTCOMES}) GROUP BY to_grade, se QUALIFY grade_total >= 200
"""

_TOP_RATED_TEMPLATE = f"""
SELECT (row_number() OVER (ORDER BY hits DESC, stock))::INT AS rank_no, stock, hits AS {{side}}_records,
       total_records, hits / total_records AS {{side}}_rate
FROM (
    SELECT stock, count(*) FILTER (to_grade IN ({{grades}})) AS hits, count(*) AS total_records
    FROM ({RATING_OUTCOMES}) WHERE year(recom_date) = 2021 GROUP BY stock
) QUALIFY rank_no <= {{k}}
"""
MOST_BOUGHT = _TOP_RATED_TEMPLATE.format(side="buy", grades="'Buy'", k=25)
MOST_SOLD = _TOP_RATED_TEMPLATE.format(
    side="sell", grades="'Sell', 'Underweight', 'Underperform'", k=20
)

MONTHLY_ACCURACY = f"""
SELECT to_grade, date_trunc('month', recom_date)::DATE AS recom_month, count(*) AS num_records,
       count(*) FILTER (if(to_grade = 'Buy', growth_rate > 0, growth_rate < 0)) AS num_hits,
       num_hits / num_records AS hit_rate
FROM ({RATING_OUTCOMES}) WHERE to_grade IN ('Buy', 'Sell') GROUP BY to_grade, recom_month
"""

SMOOTH_MONTHLY_ACCURACY = f"""
WITH points AS (
    SELECT to_grade AS series, recom_month AS x, num_records, hit_rate AS y,
           (count(*) OVER (PARTITION BY to_grade) * if(to_grade = 'Buy', 2, 3) + 9) // 10 AS k
    FROM ({MONTHLY_ACCURACY})
)
SELECT series AS to_grade, x AS recom_month, num_records, y AS hit_rate, smooth AS smooth_rate
FROM points JOIN {LOCAL_LINEAR_FITS} USING (series, x)
"""

# The F-test p-value is the incomplete beta function, evaluated with the binomial-type series in Abramowitz and
# Stegun, 26.5.4, on whichever tail of the distribution converges quickly.
_ANOVA_TEMPLATE = f"""
WITH spread AS (
    SELECT {{test}} AS test, to_grade, growth_rate AS y, avg(y) OVER (PARTITION BY test) AS overall,
           avg(y) OVER grade AS own, min(y) OVER grade < max(y) OVER grade AS varies
    FROM {_MAIN_OUTCOMES} WHERE y IS NOT NULL WINDOW grade AS (PARTITION BY test, to_grade)
), tests AS (
    SELECT test, count(DISTINCT to_grade)::INT AS num_groups, count(*) AS num_values,
           num_groups::BIGINT - 1 AS df_between, num_values - num_groups AS df_within,
           sum(pow(own - overall, 2)) AS ss_between, sum(pow(y - own, 2)) AS ss_within,
           if(num_groups > 1 AND bool_or(varies), (ss_between / df_between) / (ss_within / df_within), NULL)
               AS f_value
    FROM spread GROUP BY test
), sides AS (
    SELECT test, ss_between < ss_within AS flipped,
           greatest(least(ss_between, ss_within) / (ss_between + ss_within), 1e-300) AS x,
           if(flipped, df_between, df_within) / 2 AS a, if(flipped, df_within, df_between) / 2 AS b
    FROM tests WHERE f_value IS NOT NULL
), tails AS (
    SELECT test, flipped, list_sum(list_transform(range(200 + (8 * x * (a + b))::BIGINT), lambda j: exp(
               lgamma(a + b + j) - lgamma(a + j + 1) - lgamma(b) + (a + j) * ln(x) + b * ln(1 - x)))) AS area
    FROM sides
)
SELECT tests.*, if(flipped, 1 - area, area) AS p_value FROM tests LEFT JOIN tails USING (test)
"""
GRADE_ANOVA = f"SELECT * EXCLUDE (test) FROM ({_ANOVA_TEMPLATE.format(test='0')})"
FIRM_ANOVA = (
    f"SELECT * RENAME (test AS firm) FROM ({_ANOVA_TEMPLATE.format(test='firm')})"
)

GROWTH_BY_GRADE = f"""
SELECT to_grade, {DESCRIBE_X} FROM (SELECT *, growth_rate AS x FROM ({RATING_OUTCOMES}))
GROUP BY to_grade HAVING count(x) > 100
"""

GROWTH_BY_SIGN = f"""
SELECT pos_growth, {DESCRIBE_X} FROM (SELECT *, growth_rate AS x FROM ({RATING_OUTCOMES})) GROUP BY pos_growth
"""

GROWTH_DENSITY = f"""
SELECT to_grade, floor(growth_rate / 0.02::DOUBLE)::BIGINT AS bin_no, bin_no * 0.02::DOUBLE AS bin_start,
       count(*) AS num_records, count(*) / (0.02::DOUBLE * sum(count(*)) OVER (PARTITION BY to_grade)) AS density
FROM {_MAIN_OUTCOMES} WHERE growth_rate <= 5 GROUP BY to_grade, bin_no
"""

_BOXPLOT_TEMPLATE = f"""
WITH growth AS (SELECT {{keys}}, growth_rate AS x FROM {_MAIN_OUTCOMES} WHERE growth_rate <= 5),
boxes AS (SELECT {{keys}}, {DESCRIBE_X} FROM growth GROUP BY {{keys}})
SELECT {{keys}}, num_values, min(x) FILTER (inside) AS whisker_low, q1, q2, q3,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS num_outliers
FROM (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM growth JOIN boxes USING ({{keys}})
) GROUP BY ALL
"""
GROWTH_BOXPLOT = _BOXPLOT_TEMPLATE.format(keys="to_grade")
FIRM_BOXPLOT = _BOXPLOT_TEMPLATE.format(keys="firm, to_grade")
