"""Explicit schemas for the tables the library reads and writes, used instead of schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
INSTANT = TimestampType()
CLOCK_TIME = TimestampNTZType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
_PRICES = dict.fromkeys(PRICE_COLUMNS, DOUBLE)

PRICE_HISTORY = build_schema(
    trade_date=DATE,
    **_PRICES,
    volume=BIGINT,
    se=STRING,
    stock=STRING,
    refresh_date=INSTANT,
)
PRICE_FEED = build_schema(
    symbol=STRING,
    trade_date=DATE,
    **_PRICES,
    adj_close=DOUBLE,
    volume=BIGINT,
    fetched_at=INSTANT,
)
TICKERS = build_schema(
    symbol=STRING,
    company_name=STRING,
    last_sale=DOUBLE,
    pct_change=DOUBLE,
    market_cap=DOUBLE,
    country=STRING,
    ipo_year=INT,
    sector=STRING,
    industry=STRING,
    se=STRING,
)
LISTING_LINES = build_schema(line_id=BIGINT, se=STRING, csv_line=STRING)
PAYLOADS = build_schema(
    pull_id=BIGINT, symbol=STRING, fetched_at=INSTANT, payload=STRING
)
RATINGS = build_schema(
    recom_date=CLOCK_TIME,
    firm=STRING,
    to_grade=STRING,
    from_grade=STRING,
    rating_action=STRING,
    stock=STRING,
    refresh_date=INSTANT,
)
INDEX_MEMBERS = build_schema(symbol=STRING)

ATTRIBUTES = build_schema(
    stock=STRING,
    exchange_code=STRING,
    short_name=STRING,
    long_name=STRING,
    current_price=DOUBLE,
    target_low_price=DOUBLE,
    target_mean_price=DOUBLE,
    target_median_price=DOUBLE,
    target_high_price=DOUBLE,
    recommendation=STRING,
    date_utc=INSTANT,
)
HOLDERS = build_schema(
    holder=STRING,
    shares=BIGINT,
    date_reported=DATE,
    perc_out=DOUBLE,
    holding_value=BIGINT,
    stock=STRING,
    refresh_date=INSTANT,
)
MERGED_PRICES = build_schema(PRICE_HISTORY, merge_action=STRING)
LOAD_LOG = build_schema(
    run_time=INSTANT,
    local_date=DATE,
    mark=DATE,
    status=STRING,
    rows_appended=BIGINT,
    bars_missed=BIGINT,
)
CLEAN_PRICES = build_schema(
    PRICE_HISTORY,
    date_order=BIGINT,
    day_order=BIGINT,
    company_name=STRING,
    country=STRING,
    ipo_year=INT,
    sector=STRING,
    industry=STRING,
)
TREND_RUNS = build_schema(
    model_date=INSTANT,
    stock=STRING,
    company_name=STRING,
    industry=STRING,
    r_squared=DOUBLE,
    coef=DOUBLE,
    p_values=DOUBLE,
    wt_coef=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    start_price=DOUBLE,
    end_price=DOUBLE,
    num_records_dist=BIGINT,
    growth_rate=DOUBLE,
)
HISTORY_FITS = build_schema(
    stock=STRING,
    company_name=STRING,
    sector=STRING,
    industry=STRING,
    se=STRING,
    r_squared=DOUBLE,
    coef=DOUBLE,
    wt_coef=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    start_price=DOUBLE,
    end_price=DOUBLE,
    num_records=BIGINT,
    num_dates=BIGINT,
)
PRICE_INDICATORS = build_schema(
    stock=STRING,
    trade_date=DATE,
    close_price=DOUBLE,
    close_m30_avg=DOUBLE,
    pct_change=DOUBLE,
    recent_mean_return=DOUBLE,
)
PRICE_PANEL = build_schema(
    stock=STRING,
    trade_date=DATE,
    close_price=DOUBLE,
    close_rounded=DOUBLE,
    in_last_60=BOOLEAN,
)
CONSENSUS = build_schema(
    stock=STRING,
    recom_month=DATE,
    min_recomms_date=DATE,
    num_recomms=BIGINT,
    num_firms=BIGINT,
    pos_recomms=BIGINT,
    neg_recomms=BIGINT,
    grade_average=DOUBLE,
    pos_recomms_perc=DOUBLE,
    grade_cat=STRING,
)
_RATING_PERIOD = build_schema(
    stock=STRING,
    recom_date=CLOCK_TIME,
    recom_end_date=DATE,
    firm=STRING,
    to_grade=STRING,
)
RATING_WINDOWS = build_schema(
    _RATING_PERIOD,
    se=STRING,
    trade_date=DATE,
    open_price=DOUBLE,
    close_price=DOUBLE,
    period_start=DATE,
    period_end=DATE,
)
RATING_OUTCOMES = build_schema(
    build_schema(se=STRING),
    _RATING_PERIOD,
    period_start=DATE,
    period_end=DATE,
    start_price=DOUBLE,
    end_price=DOUBLE,
    growth_rate=DOUBLE,
    pos_growth=INT,
)
FEED_COMPLETENESS = build_schema(
    trade_date=DATE,
    num_rows=BIGINT,
    num_symbols=BIGINT,
    num_late=BIGINT,
    first_fetch=INSTANT,
    last_fetch=INSTANT,
)
FEED_PARTIAL_AGGREGATES = build_schema(
    trade_date=DATE,
    symbol=STRING,
    num_rows=BIGINT,
    first_fetch=INSTANT,
    last_fetch=INSTANT,
)
RATING_PARTIAL_AGGREGATES = build_schema(
    stock=STRING,
    recom_month=DATE,
    firm=STRING,
    grade_score=INT,
    recom_date=CLOCK_TIME,
    num_ratings=BIGINT,
)
DASHBOARD = build_schema(
    model_date=INSTANT,
    rank_no=BIGINT,
    stock=STRING,
    r_squared=DOUBLE,
    coef=DOUBLE,
    growth_rate=DOUBLE,
    passed=BOOLEAN,
    panel_bars=BIGINT,
    recent_bars=BIGINT,
    recom_month=DATE,
    grade_cat=STRING,
    target_upside=DOUBLE,
    num_holders=BIGINT,
    held_share=DOUBLE,
)
MODEL_CHOICES = build_schema(
    stock=STRING, season_mode=STRING, cv_error=DOUBLE, naive_error=DOUBLE
)
