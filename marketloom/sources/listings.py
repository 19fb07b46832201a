"""Parsing of exchange listing CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.numeric import clean_numeric
from marketloom.operators.shaping import latest_per_key, normalize_headers
from marketloom.sources.files import CSV_DIALECT

# The header row, which is repeated on every page of an export.
LISTING_HEADER = (
    "Symbol",
    "Name",
    "Last Sale",
    "Net Change",
    "% Change",
    "Market Cap",
    "Country",
    "IPO Year",
    "Volume",
    "Sector",
    "Industry",
)
MIN_MARKET_CAP = 1_000_000


def parse_listings(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed rows, skipping headers, blank symbols and lines with the wrong field count."""
    csv_schema = ", ".join(
        f"`{name}` string" for name in (*LISTING_HEADER, "malformed")
    )
    record = F.from_csv(
        "csv_line",
        csv_schema,
        {**CSV_DIALECT, "columnNameOfCorruptRecord": "malformed"},
    )
    parsed_df = normalize_headers(
        lines.select("line_id", "se", F.inline(F.array(record)))
    )
    symbol = F.trim("Symbol")
    return parsed_df.filter(
        F.col("malformed").isNull() & (F.col("Symbol") != "Symbol") & (symbol != "")
    ).select(
        symbol.alias("symbol"),
        F.col("Name").alias("company_name"),
        clean_numeric(F.col("LastSale"), "$").alias("last_sale"),
        clean_numeric(F.col("Change"), "%").alias("pct_change"),
        clean_numeric(F.col("MarketCap")).alias("market_cap"),
        F.col("Country").alias("country"),
        F.col("IPOYear").try_cast("int").alias("ipo_year"),
        F.col("Sector").alias("sector"),
        F.col("Industry").alias("industry"),
        "se",
        "line_id",
    )


def build_ticker_universe(
    lines: DataFrame, min_market_cap: float = MIN_MARKET_CAP
) -> DataFrame:
    """Keep listings with a market cap of at least `min_market_cap`, then return the latest for each symbol."""
    eligible_df = parse_listings(lines).filter(F.col("market_cap") >= min_market_cap)
    return latest_per_key(eligible_df, ["symbol"], "line_id").select(
        schemas.TICKERS.names
    )
