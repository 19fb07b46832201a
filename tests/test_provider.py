"""Tests for listing and provider payload ingestion. All inputs are synthetic, and many are deliberately malformed."""

import json
from collections import Counter

import pytest

from marketloom import schemas
from marketloom.jobs import provider
from marketloom.operators.filters import sample_tickers
from marketloom.sources import payloads, tables
from marketloom.sources.listings import LISTING_HEADER, build_ticker_universe
from tests.rows import at, index_by, table, make_tickers_df, values

QUOTE = {key: 1.5 if "Price" in key else "text" for key in payloads.QUOTE_FIELDS}
RATING = {
    "Date": "2022-01-03 11:34:11",
    "Firm": " F ",
    "To Grade": "Buy",
    "From Grade": "",
}


def make_payloads_df(spark, *responses):
    rows = [
        dict(
            pull_id=pull_id,
            symbol=symbol,
            payload=body if isinstance(body, str) else json.dumps(body),
        )
        for pull_id, (symbol, body) in enumerate(responses)
    ]
    return table(spark, schemas.PAYLOADS, rows)


def test_ticker_universe_keeps_latest_listing_meeting_min_market_cap(spark):
    lines = [
        ",".join(LISTING_HEADER),
        "A,Old,$1,0,1%,2000000,,,1,,",
        ' A ,"New, ""Co""\\",$2.50,0,-0.275%,1000000,,1999.5,1,,',
        "A,Too small,$3,0,1%,999999.99,,,1,,",
        "NULL,Null Co,NA,0,n/a,5e6,,2001,1,,",
        "B,Too few,$1,0,1%,2000000,,,1,",
        "C,Too many,$1,0,1%,2000000,,,1,,,",
        " ,Blank,$1,0,1%,2000000,,,1,,",
        "",
    ]
    rows = [
        dict(line_id=line_id, se="NYSE", csv_line=line)
        for line_id, line in enumerate(lines)
    ]
    result = build_ticker_universe(table(spark, schemas.LISTING_LINES, rows))
    assert values(
        result, "symbol", "company_name", "last_sale", "pct_change", "ipo_year"
    ) == [
        ("A", 'New, "Co"\\', 2.5, -0.275, None),
        ("NULL", "Null Co", None, None, 2001),
    ]


def test_quote_validation_rejects_missing_keys_but_allows_nulls(spark):
    incomplete_quote = {key: value for key, value in QUOTE.items() if key != "exchange"}
    payloads_df = make_payloads_df(
        spark,
        (
            "A",
            QUOTE
            | {"longName": None, "currentPrice": "12", "targetLowPrice": "Infinity"},
        ),
        ("A", json.dumps(QUOTE)[:-1]),
        (
            "B",
            incomplete_quote
            | {"other": {"exchange": "nested"}, "Exchange": "wrong case"},
        ),
        ("C", [QUOTE]),
        ("unlisted", QUOTE),
    )
    result = payloads.ingest_attributes(
        payloads_df, make_tickers_df(spark, "A", "B", "C"), at(0)
    )
    columns = [
        "stock",
        "long_name",
        "current_price",
        "target_low_price",
        "target_high_price",
    ]
    assert values(result, *columns) == [("A", None, None, None, 1.5)]


def test_ingest_ratings_uses_latest_complete_list(spark):
    payloads_df = make_payloads_df(
        spark,
        ("A", [RATING | {"Firm": "Outdated"}]),
        (
            "A",
            [
                RATING,
                RATING,
                RATING | {"Date": "NaT"},
                7,
                None,
                [RATING],
                json.dumps(RATING),
            ],
        ),
        ("A", json.dumps([RATING, RATING])[:-20]),
        ("A", []),
        ("B", RATING),
        ("C", [RATING]),
        ("C", ["no ratings"]),
    )
    result = payloads.ingest_ratings(
        payloads_df, make_tickers_df(spark, "A", "B", "C"), at(0)
    )
    assert (
        values(result, "stock", "firm", "from_grade", "rating_action")
        == [("A", " F ", "", None)] * 2
    )


def test_duplicate_json_keys_resolve_to_last_value(spark):
    latest_payload = '[{"Holder":"old","Holder":"NEW","0":1,"0":null,"x":{"a":1,"a":2},'
    latest_payload += '"Date":"2022-01-03 11:34:11","Firm":"NEW"}]'
    payloads_df = make_payloads_df(
        spark, ("A", [RATING | {"Holder": "outdated"}]), ("A", latest_payload)
    )
    tickers = make_tickers_df(spark, "A")
    assert values(payloads.ingest_holders(payloads_df, tickers, at(0)), "holder") == [
        "NEW"
    ]
    assert values(payloads.ingest_ratings(payloads_df, tickers, at(0)), "firm") == [
        "NEW"
    ]
    profile = values(
        payloads.profile_fields(payloads_df, tickers),
        "field_name",
        "num_present",
        "num_filled",
    )
    assert profile == [
        ("0", 1, 0),
        *((name, 1, 1) for name in ("Date", "Firm", "Holder", "x")),
    ]
    quote = make_payloads_df(
        spark, ("A", json.dumps(QUOTE)[:-1] + ',"exchange":"last"}')
    )
    assert values(
        payloads.ingest_attributes(quote, tickers, at(0)), "exchange_code"
    ) == ["last"]


def test_rejects_json_with_trailing_content(spark):
    for filter_valid, body in (
        (payloads.usable_lists, json.dumps([RATING])),
        (payloads.usable_quotes, json.dumps(QUOTE)),
    ):
        suffixes = [
            " \n",
            ',"x":1',
            f',"body":{body}',
            ',"seal":0} x',
            ',"closed":true}',
            f",{body}",
            "}",
            "]",
        ]
        assert values(
            filter_valid(
                make_payloads_df(spark, *(("A", body + suffix) for suffix in suffixes))
            ),
            "pull_id",
        ) == [0]


def test_holder_values_of_wrong_type_become_null(spark):
    entries = [
        {"Holder": "right", "Shares": 5, "% Out": 1, "Value": -(2**63)},
        {"Holder": "wrong", "Shares": 5.0, "% Out": "0.1", "Value": 2**63},
    ]
    result = payloads.ingest_holders(
        make_payloads_df(spark, ("A", entries)), make_tickers_df(spark, "A"), at(0)
    )
    assert values(result, "holder", "shares", "perc_out", "holding_value") == [
        ("right", 5, 1.0, -(2**63)),
        ("wrong", None, None, None),
    ]


def test_all_null_holder_columns_are_dropped_on_write_and_restored_on_read(
    spark, store
):
    payloads_df = make_payloads_df(
        spark, ("A", [{"Holder": "H", "% Out": None, "0": None}] * 2)
    )
    tickers = make_tickers_df(spark, "A")
    assert tuple(provider.HOLDERS.refresh(store, payloads_df, tickers, at(0))) == (2, 1)
    holders = store.read(tables.HOLDERS)
    assert holders.columns == schemas.HOLDERS.names
    assert spark.read.parquet(*holders.inputFiles()).columns == [
        "holder",
        "stock",
        "refresh_date",
    ]
    profile = index_by(payloads.profile_fields(payloads_df, tickers), "column_name")
    assert {name: row["is_kept"] for name, row in profile.items()} == {
        "Holder": True,
        "Out": False,
        "0": False,
    }


def test_load_requires_prior_pull_and_is_idempotent(spark, store):
    with pytest.raises(FileNotFoundError):
        provider.RATINGS.load(store)
    provider.RATINGS.pull(
        store,
        make_payloads_df(spark, ("A", [RATING])),
        make_tickers_df(spark, "A"),
        at(0),
    )
    assert provider.RATINGS.load(store) == provider.RATINGS.load(store) == (1, 1)


def test_ticker_sample_depends_only_on_symbols_and_seed(spark):
    symbols = [f"S{i}" for i in range(40)]
    sampled = values(
        sample_tickers(make_tickers_df(spark, *symbols), 25, seed=42), "symbol"
    )
    assert len(set(sampled)) == 25
    assert (
        values(
            sample_tickers(
                make_tickers_df(spark, *symbols[::-1]).repartition(3), 25, seed=42
            ),
            "symbol",
        )
        == sampled
    )
    assert sample_tickers(make_tickers_df(spark, "A", "B"), 25, seed=42).count() == 2


def test_ticker_sampling_is_approximately_uniform(spark):
    tickers = make_tickers_df(spark, "A", "AA", "ZZZZ", "b/c")
    counts = Counter(
        symbol
        for seed in range(60)
        for symbol in values(sample_tickers(tickers, 2, seed), "symbol")
    )
    assert len(counts) == 4 and all(18 <= count <= 42 for count in counts.values())
