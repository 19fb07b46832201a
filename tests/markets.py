"""Synthetic input datasets for tests: an empty market and a market full of edge cases."""

import csv
import io
import json
import math
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom.sources.inputs import INPUT_SCHEMAS
from marketloom.sources.listings import LISTING_HEADER
from marketloom.sources.payloads import QUOTE_FIELDS
from tests.rows import at, make_bar, make_feed_row, make_rating, make_ticker

SYMBOLS = [
    "ZORQ",
    "NULL",
    "A/B",
    "C^D",
    "zorq",
    " PAD",
    "Ünï",
    "𠮷",
    "～",
    *(f"S{n}" for n in range(15)),
]
NAMES = [None, ' "Quoted", Inc. ', "Back\\slash\\", "Größe 𠮷 " * 9, "#Hash", "null"]
GRADES = (
    ["Buy"] * 6
    + ["Sell"] * 4
    + ["Hold", "Neutral", "Underweight", "Strong Buy", "buy", "Buy ", "", None]
)
FIRMS = ["Big"] * 8 + ["big", "Big ", "", None, "Ünï", "Small"]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "7",
    "<html>no</html>",
    '{"error": {"code": 404}}',
]


def write_market(folder, **tables):
    """Write all input tables as Parquet, leaving any that are not provided empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)


def _weekdays(start_date, end_date):
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5]


def _make_price_history(pick, symbol, symbol_index):
    days = _weekdays(
        date(2019, 12, 1) if symbol_index % 4 == 0 else date(2021, 6, 1),
        date(2022, 2, 7),
    )
    days = {
        9: days[-1:],
        10: days[-2:],
        11: days[-3:],
        12: days[:-70],
        13: days[:-2],
    }.get(symbol_index, days)
    price, drift = pick.uniform(20, 300), pick.choice([-0.02, 0.3, 0.6])
    for day_index, day in enumerate(days):
        price += drift + pick.gauss(0, 0.5)
        close = {
            14: 0.1,
            15: None,
            16: 0.0,
            17: price * (-1) ** (day_index % 45 == 0),
        }.get(symbol_index, price)
        exchange = (
            "NASDAQ" if symbol_index % 3 == 0 and day_index > len(days) - 50 else "NYSE"
        )
        row = make_bar(symbol, day, close, se=exchange)
        random_value = pick.random() if len(days) > 3 else 1
        if random_value < 0.02:
            continue
        yield row
        if random_value < 0.05:
            yield from [row] * pick.randint(1, 4)
        elif random_value < 0.10 and close:
            yield make_bar(
                symbol,
                day,
                close + pick.gauss(0, 1),
                loaded=90,
                se=pick.choice([exchange, "OTC"]),
            )
        elif random_value < 0.13:
            yield row | {
                "refresh_date": at(day, 50),
                pick.choice(["open_price", "close_price", "volume"]): None,
            }
        elif random_value < 0.14 and symbol_index > 20:
            yield make_bar(symbol, day, 0.0, loaded=60)
        if symbol == "ZORQ":
            yield from (
                make_bar(symbol, day, price + pick.gauss(0, 1), loaded=hour)
                for hour in range(15, 20)
            )


def _make_feed(pick, symbol):
    for day in _weekdays(date(2022, 1, 24), date(2022, 3, 3)):
        for delay in pick.sample([1, 2, 3, 9, 30], pick.choice([0, 1, 1, 2])):
            close = pick.choice(
                [pick.uniform(20, 300)] * 12 + [None, math.nan, math.inf, 0.0]
            )
            fetched_at = at(day + timedelta(days=delay), pick.choice([0, 1, 6]), 30)
            yield from [make_feed_row(symbol, day, close, fetched_at)] * pick.randint(
                1, 2
            )
    yield make_feed_row(symbol, None, None, at(date(2022, 2, 9)))


def _make_listing_line(pick, symbol):
    def maybe_corrupt(text):
        return pick.choice([text] * 8 + ["", "NA", "n/a", "NaN", "inf", "12d"])

    fields = [
        pick.choice([symbol, symbol, f" {symbol} ", " "]),
        pick.choice(NAMES),
        maybe_corrupt("$1.25"),
        "0.1",
    ]
    fields += [
        maybe_corrupt("-0.5%"),
        maybe_corrupt(pick.choice(["1000000.00", "999999.99", "2e9"])),
        "",
        maybe_corrupt("1999"),
        "5",
    ]
    fields += [" Tech ", "Tools, Dies"]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        pick.choice([fields] * 8 + [fields[:-1], [*fields, ""]])
    )
    return buffer.getvalue()


def _corrupt_fields(pick, record):
    """Return a copy of the record with random fields dropped, set to null or replaced with "n/a"."""
    corrupted = {
        key: pick.choice([value] * 12 + [None, "n/a"]) for key, value in record.items()
    }
    return {key: value for key, value in corrupted.items() if pick.random() > 0.03}


def _make_quote(pick):
    quote = {
        key: pick.choice([12, 0, 1.5, 1e-7, "12"] if "Price" in key else NAMES)
        for key in QUOTE_FIELDS
    }
    return _corrupt_fields(pick, quote) | {"other": {"exchange": "nested"}}


def _make_ratings(pick):
    timestamps = ["2022-01-03 11:34:11"] * 5 + [
        "2021-03-14 02:30:00",
        "NaT",
        "2022-02-30 09:00:00",
        "2022-01-03",
    ]
    record = {
        "Firm": pick.choice(FIRMS),
        "To Grade": pick.choice(GRADES),
        "From Grade": "",
        "Action": "up",
    }
    return [
        _corrupt_fields(pick, record | {"Date": pick.choice(timestamps)})
        for _ in range(4)
    ] + pick.choice([[], [3, None, "x"]])


def _make_holders(pick):
    def make_holder():
        reported_date = pick.choice(
            ["2021-12-31", "2021-12-31", "2021-02-29", "2021-1-5"]
        )
        amounts = {
            "Shares": pick.choice([5, 5.0, "5"]),
            "% Out": pick.choice([1, 0.25]),
            "Value": 2**40,
        }
        return _corrupt_fields(
            pick,
            {"Holder": pick.choice(NAMES), "Date Reported": reported_date, **amounts},
        ) | {"0": None}

    return [make_holder() for _ in range(3)] * 2 + [{}]


def _make_responses(pick, make_payload):
    for pull_id, symbol in enumerate(SYMBOLS * 3):
        text = json.dumps(make_payload(pick), ensure_ascii=pick.random() < 0.5)
        payload = pick.choice(
            [text] * 4
            + [
                text[: pick.randrange(len(text))],
                text + "x",
                pick.choice(INVALID_PAYLOADS),
            ]
        )
        yield dict(
            pull_id=pull_id,
            symbol=symbol,
            fetched_at=at(date(2022, 3, 5)),
            payload=payload,
        )


def unruly_market(seed):
    """Generate a small dataset of dirty data that satisfies only the input tables' guaranteed constraints."""
    pick = random.Random(seed)
    tickers = [
        make_ticker(
            symbol,
            company_name=pick.choice([*NAMES, ""]),
            industry=pick.choice(
                [None, "", "An industry with a name of more than thirty characters"]
            ),
            sector=pick.choice([None, "Tech", "tech"]),
            se=pick.choice(["NYSE", "NYSE", "NASDAQ", "NASDAQ", "AMEX"]),
        )
        for symbol in [*SYMBOLS[:-2], "UNPRICED"]
    ]
    lines = [
        ",".join(LISTING_HEADER),
        "",
        *(_make_listing_line(pick, symbol) for symbol in SYMBOLS * 3),
    ]
    ratings = [
        make_rating(
            pick.choice([*SYMBOLS, "ZORQ", "ZORQ", "UNPRICED"]),
            date(2020, 11, 1) + timedelta(days=pick.randrange(470)),
            pick.choice(GRADES),
            (
                pick.choice(FIRMS)
                if pick.random() > 0.02
                else f"Rare {pick.randrange(12)}"
            ),
            pick.choice([0, 9, 23]),
        )
        for _ in range(2500)
    ]
    return dict(
        price_history=[
            row
            for index, symbol in enumerate(SYMBOLS)
            for row in _make_price_history(pick, symbol, index)
        ],
        price_feed=[row for symbol in SYMBOLS for row in _make_feed(pick, symbol)],
        tickers=tickers,
        listing_lines=[
            dict(line_id=n, se=pick.choice(["NYSE", "NASDAQ"]), csv_line=line)
            for n, line in enumerate(lines)
        ],
        quote_payloads=list(_make_responses(pick, _make_quote)),
        rating_payloads=list(_make_responses(pick, _make_ratings)),
        holder_payloads=list(_make_responses(pick, _make_holders)),
        analyst_ratings=ratings + ratings[:200],
        index_members=[
            dict(symbol=symbol) for symbol in [*SYMBOLS[:20], "ZORQ", None, "UNKNOWN"]
        ],
    )
