"""Exchange candle responses.

A payload is a JSON array of 12-element candle arrays: open time (epoch ms),
open, high, low, close, volume, close time (epoch ms), quote asset volume,
number of trades, taker buy base and quote volumes, and an unused field.
Error objects and unparsable payloads hold no candles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.json import exact_json
from moodtick.functions.time import epoch_millis_to_ts

# Names of the twelve positions of a candle array, in order.
CANDLE_FIELDS = (
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base_asset", "taker_buy_quote_asset", "ignore",
)

CANDLE_COLUMNS = (
    "symbol", "open_time", "open", "high", "low", "close", "close_time",
    "volume_1h", "quote_asset_volume", "number_of_trades",
)


def candle_arrays(raw: DataFrame) -> DataFrame:
    """``body``, the payload as a variant, and ``candles``, its arrays of text if it holds nothing else."""
    rows = raw.withColumn("body", exact_json(F.col("payload")))
    elements = F.try_variant_get("body", "$", "array<variant>")
    only_arrays = F.forall(elements, lambda e: F.coalesce(F.startswith(F.schema_of_variant(e), F.lit("ARRAY")), F.lit(False)))
    return rows.withColumn("candles", F.when(only_arrays, F.try_variant_get("body", "$", "array<array<string>>")))


def read_candles(raw: DataFrame) -> DataFrame:
    """One row per candle array of each response, every position named and typed."""
    exploded = candle_arrays(raw).select(
        "response_id", "symbol", "fetched_at",
        F.posexplode("candles").alias("p", "c"),
    )
    c = F.col("c")

    def num(i: int):
        return F.get(c, i).try_cast("double")

    open_time = epoch_millis_to_ts(F.get(c, 0).try_cast("bigint"))
    close_time = epoch_millis_to_ts(F.get(c, 6).try_cast("bigint"))
    return exploded.select(
        "response_id", "symbol", "fetched_at",
        (F.col("p") + 1).cast("int").alias("position"),
        open_time.alias("open_time"),
        num(1).alias("open"), num(2).alias("high"), num(3).alias("low"), num(4).alias("close"),
        num(5).alias("volume"),
        close_time.alias("close_time"),
        num(7).alias("quote_asset_volume"),
        F.get(c, 8).try_cast("double").cast("bigint").alias("number_of_trades"),
        num(9).alias("taker_buy_base_asset"),
        num(10).alias("taker_buy_quote_asset"),
        (close_time < F.col("fetched_at")).alias("is_closed"),
    )
