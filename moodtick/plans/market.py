"""Market jobs: listing snapshots, coin tags, candles and price summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.operators import market
from moodtick.plans import warehouse as wh


def filter_symbol(spark: SparkSession, root: str, symbol: str = "BTC") -> DataFrame:
    """Market rows of one symbol, matched exactly."""
    rows = market.filter_symbol(wh.final_market(spark, root), symbol)
    return rows.select("response_id", "symbol", "name", "price", "volume_24h", "market_cap", "cmc_rank",
                       "last_updated")


def listing_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag of each coin element of each listing response."""
    return wh.final_coin_tags(spark, root)


def read_candles(spark: SparkSession, root: str) -> DataFrame:
    """Every candle array of every candle response, all twelve positions named and typed."""
    return wh.all_candles(spark, root).select(
        "response_id", "symbol", "fetched_at", "position", "open_time", "open", "high", "low", "close",
        "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_asset",
        "taker_buy_quote_asset", "is_closed")


def candle_facts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded candles in the warehouse fact shape with a stable 64-bit id."""
    return market.candle_facts(wh.loaded_candles(spark, root))


def latest_candles(spark: SparkSession, root: str, symbol: str = "BTCUSDT", interval: str = "1h",
                   n: int = 10) -> DataFrame:
    """The ``n`` newest loaded candles of one pair and interval."""
    from moodtick.operators.market import closed_candles
    from moodtick.sources import candles as candle_source
    from moodtick.sources import tables

    raw = tables.candle_responses(spark, root).where(F.col("interval") == interval)
    loaded = closed_candles(candle_source.read_candles(raw))
    return market.latest_candles(loaded, symbol, n)


def top_listings(spark: SparkSession, root: str, start: int = 1, n: int = 150) -> DataFrame:
    """One page of coins by rank per listing snapshot."""
    return market.top_listings(wh.final_market(spark, root), start, n)


def symbol_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol from its latest snapshot, in the dimension's shape."""
    return market.symbol_dimension(wh.final_market(spark, root))


def hourly_coin_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quote count, mean, low, high and last price per symbol and hour."""
    return market.hourly_coin_prices(wh.final_market(spark, root))
