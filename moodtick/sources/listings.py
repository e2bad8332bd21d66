"""Coin listing responses: raw JSON kept as a semi-structured value, then flattened.

A response is ``{"status": {...}, "data": [coin, ...]}``; each coin carries
identity fields, supplies, a rank, tags and ``quote.<currency>`` market data.
Error responses have ``data`` null.  Fields are read by path from a
``VariantType`` value, so a missing field or JSON null gives NULL and a
fractional integer field truncates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions.json import exact_json

# Quote fields of one currency, in the warehouse's column order.
QUOTE_FIELDS = (
    "market_cap",
    "market_cap_dominance",
    "fully_diluted_market_cap",
    "price",
    "volume_24h",
    "volume_7d",
    "volume_30d",
    "percent_change_1h",
    "percent_change_24h",
    "percent_change_7d",
)

MARKET_COLUMNS = (
    "response_id", "symbol", "name", "cmc_rank", "circulating_supply", "total_supply", "max_supply",
    "num_market_pairs", *QUOTE_FIELDS, "last_updated",
)


def parse_responses(raw: DataFrame) -> DataFrame:
    """``response_id, fetched_at, json_data`` with ``json_data`` as a variant (null if unparsable)."""
    return raw.select("response_id", "fetched_at", exact_json(F.col("json_data")).alias("json_data"))


def _data(v: Column) -> Column:
    return F.try_variant_get(v, "$.data", "array<variant>")


def coin_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of ``data``: ``response_id, fetched_at, position, coin``."""
    return parsed.select(
        "response_id", "fetched_at",
        F.posexplode(_data(F.col("json_data"))).alias("position", "coin"),
    )


def flatten_listings(parsed: DataFrame, currency: str = "USD", extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed market rows, one per coin element per response; ``extra`` columns of the response go along."""
    coin = F.col("coin")

    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(coin, path, typ)

    quote = [get(f"$.quote.{currency}.{f}", "double").alias(f) for f in QUOTE_FIELDS]
    return coin_elements(parsed).select(
        "response_id",
        get("$.symbol", "string").alias("symbol"),
        get("$.name", "string").alias("name"),
        get("$.cmc_rank", "bigint").alias("cmc_rank"),
        get("$.circulating_supply", "double").alias("circulating_supply"),
        get("$.total_supply", "double").alias("total_supply"),
        get("$.max_supply", "double").alias("max_supply"),
        get("$.num_market_pairs", "bigint").alias("num_market_pairs"),
        *quote,
        get("$.last_updated", "timestamp").alias("last_updated"),
        *extra,
    )


def listing_tags(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``response_id, symbol, tags``: one row per tag of each coin; untagged coins give none."""
    coin = F.col("coin")
    return coin_elements(parsed).select(
        "response_id",
        F.try_variant_get(coin, "$.symbol", "string").alias("symbol"),
        F.explode(F.try_variant_get(coin, "$.tags", "array<string>")).alias("tags"),
        *extra,
    )
