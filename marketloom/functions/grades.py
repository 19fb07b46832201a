"""Normalize grades from different analyst firms to a common numeric scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Analyst grades by score, from most bullish to most bearish. Spelling must match exactly.
GRADES_BY_SCORE = {
    3: ("Strong Buy", "Top Pick"),
    2: ("Buy", "Market Outperform", "Long-Term Buy"),
    1: ("Outperform", "Overweight", "Positive", "Accumulate"),
    0: (
        "Neutral",
        "Hold",
        "Market Perform",
        "Equal-Weight",
        "Equal-weight",
        "In-Line",
        "Sector Perform",
        "Perform",
        "Sector Weight",
        "Peer Perform",
        "Mixed",
        "Hold Neutral",
        "Average",
    ),
    -1: ("Underperform", "Underweight"),
    -2: ("Reduce", "Negative"),
    -3: ("Sell",),
}

# The four most common grades, compared in the significance tests and distribution charts.
MAIN_GRADES = ("Buy", "Neutral", "Hold", "Sell")
# Grades treated as sell recommendations when ranking stocks.
SELL_GRADES = ("Sell", "Underweight", "Underperform")

# Inclusive mean score thresholds for a monthly consensus of Buy or Sell.
BUY_FROM, SELL_UP_TO = 1.0, -0.5


def grade_score(grade: Column) -> Column:
    """Map a grade to a score from -3 to 3; null for unrecognized grades."""
    return F.coalesce(
        *(F.when(grade.isin(*names), score) for score, names in GRADES_BY_SCORE.items())
    )


def consensus_label(mean_score: Column) -> Column:
    """Map a mean score to Buy, Sell or Neutral. Null maps to Neutral."""
    return (
        F.when(mean_score >= BUY_FROM, "Buy")
        .when(mean_score <= SELL_UP_TO, "Sell")
        .otherwise("Neutral")
    )
