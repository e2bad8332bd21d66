"""Market tables: listing snapshots, the coin dimension, candles and price summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start
from moodtick.operators.rows import descending_long, descending_time, first_by
from moodtick.sources.candles import CANDLE_COLUMNS

DIMENSION_COLUMNS = (
    "symbol_code", "name", "cmc_rank", "circulating_supply", "total_supply", "max_supply", "num_market_pairs",
    "market_cap_by_total_supply_strict", "market_cap_dominance", "fully_diluted_market_cap", "last_updated",
)


def filter_symbol(market: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Market rows of one symbol, matched exactly (case-sensitive, untrimmed)."""
    return market.where(F.col("symbol") == F.lit(symbol))


def symbol_dimension(market: DataFrame) -> DataFrame:
    """One row per symbol from its latest snapshot, in the dimension's shape.

    Latest means greatest ``last_updated``, then largest ``response_id``, then
    smallest ``cmc_rank``, then smallest ``name``.  Supplies and caps become
    whole numbers truncated toward zero.
    """
    latest = first_by(market, "symbol", [
        descending_time("last_updated"),
        descending_long("response_id"),
        F.coalesce(F.col("cmc_rank"), F.lit(2**63 - 1)),
        F.col("name").isNull(), F.col("name"),
    ])

    def whole(c: str):
        return F.col(c).cast("bigint").alias(c)

    return latest.select(
        F.col("symbol").alias("symbol_code"),
        "name", "cmc_rank",
        whole("circulating_supply"), whole("total_supply"), whole("max_supply"),
        "num_market_pairs",
        F.lit(None).cast("bigint").alias("market_cap_by_total_supply_strict"),
        whole("market_cap_dominance"), whole("fully_diluted_market_cap"),
        "last_updated",
    )


def top_listings(market: DataFrame, start: int = 1, n: int = 150) -> DataFrame:
    """One page of coins per snapshot by rank (nulls last; ties by symbol, name).

    A window per response: a response holds one API page, so each partition
    of the window is bounded by the page size the fetch asked for.
    """
    w = Window.partitionBy("response_id").orderBy(
        F.col("cmc_rank").asc_nulls_last(), F.col("symbol").asc_nulls_last(), F.col("name").asc_nulls_last())
    ranked = market.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position").between(start, start + n - 1)).select(
        "response_id", F.col("position").cast("int"), "symbol", "name", "cmc_rank", "price")


def hourly_coin_prices(market: DataFrame) -> DataFrame:
    """Per symbol and hour of ``last_updated``: quote count, mean, low, high and last price."""
    order = F.struct(
        F.col("last_updated"), F.col("response_id"), -F.coalesce(F.col("cmc_rank"), F.lit(2**62)))
    return market.groupBy("symbol", hour_start("last_updated").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("price").alias("average_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.max_by("price", order).alias("last_price"),
    ).where(F.col("hour_start").isNotNull())


def closed_candles(candles: DataFrame) -> DataFrame:
    """Loadable candles: one per ``(symbol, open_time)`` among closed ones.

    Values come from the earliest-fetched response that holds the candle
    closed (ties: smallest ``response_id``).
    """
    closed = candles.where(F.col("is_closed")).withColumn("volume_1h", F.col("volume"))
    first = first_by(
        closed.select(*CANDLE_COLUMNS, "fetched_at", "response_id"),
        ["symbol", "open_time"],
        [F.col("fetched_at"), F.col("response_id")],
    )
    return first.select(*CANDLE_COLUMNS)


def candle_facts(loaded: DataFrame) -> DataFrame:
    """Warehouse candle facts: a stable 64-bit id from ``(symbol, open_time)`` and the warehouse names."""
    return loaded.select(
        F.xxhash64("symbol", "open_time").alias("id"),
        F.col("symbol").alias("symbol_code"),
        "open_time", "open", "high", "low", "close", "close_time",
        F.col("volume_1h").alias("volume_last_1h"),
        "quote_asset_volume", "number_of_trades",
    )


def latest_candles(loaded: DataFrame, symbol: str = "BTCUSDT", n: int = 10) -> DataFrame:
    """The ``n`` newest loaded candles of one pair (a top-n, planned as a take-ordered)."""
    return loaded.where(F.col("symbol") == symbol).orderBy(F.col("open_time").desc()).limit(n)
