"""Parsing of the provider's raw JSON responses: quotes, analyst ratings and institutional holders.

Requests can fail in many ways and may be retried, so each reader uses only the latest valid response for each
listed symbol. If a JSON object has duplicate keys, the last value is used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from marketloom.functions.dates import parse_clock_time, parse_date
from marketloom.functions.json_values import (
    json_integer,
    json_number,
    extract_json_objects,
    json_text,
    parse_json_strict,
)
from marketloom.functions.text import normalize_header
from marketloom.operators.shaping import latest_per_key, add_batch_metadata
from marketloom.schemas import STRING, build_schema

# Provider JSON key -> (output column name, value parser).
QUOTE_FIELDS = {
    "exchange": ("exchange_code", json_text),
    "shortName": ("short_name", json_text),
    "longName": ("long_name", json_text),
    "currentPrice": ("current_price", json_number),
    "targetLowPrice": ("target_low_price", json_number),
    "targetMeanPrice": ("target_mean_price", json_number),
    "targetMedianPrice": ("target_median_price", json_number),
    "targetHighPrice": ("target_high_price", json_number),
    "recommendationKey": ("recommendation", json_text),
}
RATING_FIELDS = {
    "Date": ("recom_date", lambda value: parse_clock_time(json_text(value))),
    "Firm": ("firm", json_text),
    "To Grade": ("to_grade", json_text),
    "From Grade": ("from_grade", json_text),
    "Action": ("rating_action", json_text),
}
HOLDER_FIELDS = {
    "Holder": ("holder", json_text),
    "Shares": ("shares", json_integer),
    "Date Reported": ("date_reported", lambda value: parse_date(json_text(value))),
    "% Out": ("perc_out", json_number),
    "Value": ("holding_value", json_integer),
}


def _build_variant_schema(fields: dict) -> StructType:
    """Build a schema of variants, which preserve JSON types and distinguish explicit nulls from missing keys."""
    return build_schema(**dict.fromkeys(fields, VariantType()))


def _extract_columns(fields: dict, record: Column) -> list[Column]:
    return [parser(record[key]).alias(name) for key, (name, parser) in fields.items()]


def _add_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown, so filters don't parse the JSON again."""
    return F.explode(F.array(value))


def _get_latest_listed_responses(responses: DataFrame, tickers: DataFrame) -> DataFrame:
    latest_df = latest_per_key(responses, ["symbol"], "pull_id").drop("pull_id")
    return latest_df.join(tickers, "symbol", "left_semi").withColumnRenamed(
        "symbol", "stock"
    )


def usable_lists(pulls: DataFrame) -> DataFrame:
    """Return the pulls whose payload is a complete, non-empty JSON array, regardless of element type."""
    entries = parse_json_strict(F.col("payload"), ArrayType(STRING))
    return pulls.filter(F.size(entries) > 0).select("symbol", "pull_id", "payload")


def usable_quotes(pulls: DataFrame) -> DataFrame:
    """Parse quote payloads and keep the complete ones. Every key must be present, but its value may be null."""
    quote = F.col("quote")
    parsed = _add_pushdown_barrier(
        parse_json_strict(F.col("payload"), _build_variant_schema(QUOTE_FIELDS))
    ).alias("quote")
    return (
        pulls.select("symbol", "pull_id", parsed)
        .filter(
            F.forall(
                F.array(*(quote[key] for key in QUOTE_FIELDS)),
                lambda value: value.isNotNull(),
            )
        )
        .select("symbol", "pull_id", *_extract_columns(QUOTE_FIELDS, quote))
    )


def _explode_objects(
    pulls: DataFrame, tickers: DataFrame, schema: DataType
) -> DataFrame:
    """Explode each stock's latest valid array into one `record` per object, parsed with a struct or map schema."""
    return (
        _get_latest_listed_responses(usable_lists(pulls), tickers)
        .select(
            "stock", F.explode(extract_json_objects(F.col("payload"))).alias("entry")
        )
        .dropna(subset="entry")
        .select(
            "stock", _add_pushdown_barrier(F.from_json("entry", schema)).alias("record")
        )
    )


def _parse_records(pulls: DataFrame, tickers: DataFrame, fields: dict) -> DataFrame:
    return _explode_objects(pulls, tickers, _build_variant_schema(fields)).select(
        *_extract_columns(fields, F.col("record")), "stock"
    )


def ingest_attributes(
    pulls: DataFrame, tickers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the names, current price and analyst price targets for each stock."""
    return add_batch_metadata(
        _get_latest_listed_responses(usable_quotes(pulls), tickers),
        run_time,
        stamp="date_utc",
    )


def ingest_ratings(
    pulls: DataFrame, tickers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per rating with a valid timestamp, including duplicates."""
    return add_batch_metadata(
        _parse_records(pulls, tickers, RATING_FIELDS).dropna(subset="recom_date"),
        run_time,
    )


def ingest_holders(
    pulls: DataFrame, tickers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per holder entry, including duplicates. Values of the wrong type become null."""
    return add_batch_metadata(_parse_records(pulls, tickers, HOLDER_FIELDS), run_time)


def profile_fields(pulls: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count occurrences and non-null values of each JSON key in the loaded records, including unknown keys."""
    keys = F.map_keys("record")
    deduplicated_entries = F.filter(
        F.map_entries("record"),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    records_df = _explode_objects(pulls, tickers, MapType(STRING, STRING))
    fields_df = records_df.select(
        F.inline(deduplicated_entries).alias("field_name", "value")
    )
    counts_df = fields_df.groupBy("field_name").agg(
        F.count("*").alias("num_present"), F.count("value").alias("num_filled")
    )
    return counts_df.select(
        "field_name",
        normalize_header(F.col("field_name")).alias("column_name"),
        "num_present",
        "num_filled",
        (F.col("num_filled") > 0).alias("is_kept"),
    )


def find_missing_responses(
    pulls: DataFrame, valid_df: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Return the listed symbols with no response in `valid_df`, along with their request counts."""
    attempts_df = pulls.groupBy("symbol").agg(F.count("*").alias("num_pulls"))
    missing_df = tickers.select("symbol").join(
        valid_df.select("symbol").distinct(), "symbol", "left_anti"
    )
    return missing_df.join(attempts_df, "symbol", "left").fillna(0)
