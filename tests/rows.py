"""Helpers for building small test tables. All symbols, firms and prices in the tests are synthetic."""

from datetime import UTC, date, datetime, timedelta

from marketloom import schemas
from marketloom.runtime.literals import literal_table

MONDAY = date(2022, 1, 3)


def as_date(offset):
    """Convert a day offset from MONDAY to a date. Dates and None are returned unchanged."""
    return (
        offset
        if offset is None or isinstance(offset, date)
        else MONDAY + timedelta(days=offset)
    )


def at(offset, hour=0, minute=0):
    day = as_date(offset)
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
        hours=hour, minutes=minute
    )


def make_bar(stock, day, close, loaded=23, **overrides):
    """Build a price history row whose refresh_date is `loaded` hours after midnight UTC on `day`."""
    row = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    return (
        row
        | dict(
            stock=stock,
            trade_date=as_date(day),
            volume=100,
            se="NYSE",
            refresh_date=at(day, loaded),
        )
        | overrides
    )


def make_series(stock, closes, first_day=0):
    return [
        make_bar(stock, first_day + offset, close)
        for offset, close in enumerate(closes)
    ]


def make_feed_row(symbol, day, close, fetched_at, **overrides):
    row = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    return (
        row
        | dict(
            symbol=symbol, trade_date=as_date(day), volume=100, fetched_at=fetched_at
        )
        | overrides
    )


def make_ticker(symbol, **overrides):
    return (
        dict(symbol=symbol, company_name=f"{symbol} Inc.", market_cap=1e9, se="NYSE")
        | overrides
    )


def make_rating(stock, day, grade, firm="Firm", hour=9):
    rated_at = at(day, hour).replace(tzinfo=None)
    return dict(
        stock=stock, recom_date=rated_at, firm=firm, to_grade=grade, refresh_date=at(60)
    )


def table(spark, schema, rows):
    return literal_table(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_prices_df(spark, *groups):
    return table(
        spark, schemas.PRICE_HISTORY, [row for group in groups for row in group]
    )


def make_feed_df(spark, rows):
    return table(spark, schemas.PRICE_FEED, rows)


def make_tickers_df(spark, *rows):
    return table(
        spark,
        schemas.TICKERS,
        [make_ticker(row) if isinstance(row, str) else row for row in rows],
    )


def make_ratings_df(spark, rows):
    return table(spark, schemas.RATINGS, rows)


def collect_records(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, or as scalars if only one is given."""
    arrow_table = df.select(*columns or df.columns).toArrow()
    sorted_rows = arrow_table.sort_by(
        [(name, "ascending") for name in arrow_table.column_names]
    ).to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values())
        for row in sorted_rows
    ]


def index_by(df, key="stock"):
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}
