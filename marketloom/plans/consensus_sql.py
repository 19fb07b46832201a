"""DuckDB SQL queries for analyst grades and monthly consensus."""

from marketloom.plans.backtest_sql import RATING_OUTCOMES
from marketloom.plans.common_sql import DAILY_BARS, GRADE_SCORE
from marketloom.plans.loads_sql import with_nightly_loads

GRADE_COUNTS = f"""
SELECT to_grade, {GRADE_SCORE} AS grade_score, count(*) AS num_records
FROM analyst_ratings WHERE to_grade IS NOT NULL GROUP BY to_grade
"""

UNSCORED_RATINGS = f"SELECT * FROM analyst_ratings WHERE to_grade IS NOT NULL AND {GRADE_SCORE} IS NULL"

RATINGS_EXTRACT = (
    "SELECT * FROM analyst_ratings WHERE recom_date >= TIMESTAMP '2020-01-01'"
)

FIRMS_PER_MONTH = """
SELECT year(recom_date)::INT AS year, date_trunc('month', recom_date)::DATE AS month,
       count(DISTINCT firm) AS num_firms
FROM analyst_ratings GROUP BY ALL
"""

SCORED_RATINGS = f"""
SELECT stock, date_trunc('month', recom_date)::DATE AS recom_month, recom_date, firm, to_grade,
       {GRADE_SCORE} AS grade_score
FROM analyst_ratings
"""

MONTHLY_CONSENSUS = f"""
SELECT stock, recom_month, min(recom_date)::DATE AS min_recomms_date, count(*) AS num_recomms,
       count(DISTINCT firm) AS num_firms, count(*) FILTER (grade_score > 0) AS pos_recomms,
       count(*) FILTER (grade_score < 0) AS neg_recomms, avg(grade_score) AS grade_average,
       pos_recomms / num_recomms AS pos_recomms_perc,
       CASE WHEN grade_average >= 1 THEN 'Buy' WHEN grade_average <= -0.5 THEN 'Sell'
            ELSE 'Neutral' END AS grade_cat
FROM ({SCORED_RATINGS}) GROUP BY stock, recom_month
"""

RATINGS_IN_BUY_MONTHS = f"""
SELECT * FROM ({SCORED_RATINGS}) QUALIFY avg(grade_score) OVER (PARTITION BY stock, recom_month) >= 1
"""

CONSENSUS_OVERLAY = f"""
SELECT bars.stock, trade_date, close_price, num_recomms, num_firms, grade_average, grade_cat,
       (num_firms >= 3) IS TRUE AS show_marker
FROM {DAILY_BARS} bars
LEFT JOIN ({MONTHLY_CONSENSUS}) AS months ON bars.stock = months.stock AND trade_date = min_recomms_date
"""

UNMATCHED_CONSENSUS = f"""
SELECT stock, recom_month, min_recomms_date, num_firms, grade_cat
FROM ({MONTHLY_CONSENSUS}) AS months
ANTI JOIN price_history prices ON prices.stock = months.stock AND trade_date = min_recomms_date
"""

SNAPPED_CONSENSUS = f"""
SELECT months.stock, recom_month, min_recomms_date, grade_cat, trade_date AS snapped_date,
       (trade_date - min_recomms_date)::INT AS days_moved, close_price
FROM ({MONTHLY_CONSENSUS}) AS months
ASOF LEFT JOIN {DAILY_BARS} bars ON bars.stock = months.stock AND min_recomms_date <= trade_date
"""

CONSENSUS_BACKTEST = f"""
WITH ends AS (
    SELECT stock, date_trunc('month', trade_date)::DATE AS recom_month, arg_max(close_price, trade_date) AS price
    FROM {DAILY_BARS} WHERE close_price IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT a.stock, a.recom_month, (b.price - a.price) / a.price AS growth
    FROM ends a JOIN ends b ON a.stock = b.stock AND b.recom_month = a.recom_month + INTERVAL 1 MONTH
    WHERE a.price > 0 AND b.price >= 0
)
SELECT grade_cat, count(*) AS num_months, count(growth) AS num_measured,
       count(*) FILTER (growth > 0) AS num_rises, count(*) FILTER (growth < 0) AS num_falls,
       num_rises / nullif(num_measured, 0) AS rise_rate, avg(growth) AS avg_growth_rate
FROM ({MONTHLY_CONSENSUS}) LEFT JOIN moves USING (stock, recom_month)
WHERE num_firms >= 3 GROUP BY grade_cat
"""

CONSENSUS_BEFORE_AND_AFTER = f"""
WITH results AS (
    SELECT stock, date_trunc('month', recom_date)::DATE AS recom_month, count(*) AS outcomes,
           count(*) FILTER (growth_rate > 0) AS rises, avg(growth_rate) AS avg_growth_rate
    FROM {with_nightly_loads(RATING_OUTCOMES)} GROUP BY ALL
)
SELECT stock, recom_month, new.num_recomms, new.num_firms, new.grade_average, new.grade_cat,
       old.grade_cat AS previous_grade_cat, coalesce(outcomes, 0) AS num_outcomes, coalesce(rises, 0) AS num_rises,
       avg_growth_rate
FROM {with_nightly_loads(MONTHLY_CONSENSUS)} new
LEFT JOIN ({MONTHLY_CONSENSUS}) old USING (stock, recom_month) LEFT JOIN results USING (stock, recom_month)
"""
