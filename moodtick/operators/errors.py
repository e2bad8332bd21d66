"""Reports of API responses that loaded nothing.

Both take raw responses with an ``attempt`` number and give a row for each one
without usable content: why, and the error that the body names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.json import exact_json
from moodtick.sources.candles import candle_arrays


def candle_errors(responses: DataFrame) -> DataFrame:
    """Responses whose payload is not a JSON array of arrays; an empty array is no error."""
    rows = candle_arrays(responses)
    is_object = F.schema_of_variant("body").startswith("OBJECT")
    reason = (F.when(F.col("body").isNull(), "unparsable").when(is_object, "error_object")
              .when(F.col("candles").isNull(), "not_candles"))
    return rows.withColumn("reason", reason).where("reason is not null").select(
        "attempt", "response_id", "symbol", F.date_trunc("hour", "fetched_at").alias("run_hour"), "reason",
        F.when(is_object, F.try_variant_get("body", "$.code", "bigint")).alias("error_code"),
        F.when(is_object, F.try_variant_get("body", "$.msg", "string")).alias("error_message"))


def listing_errors(responses: DataFrame) -> DataFrame:
    """Responses without a coin, whatever their status says."""
    rows = responses.withColumn("body", exact_json(F.col("json_data")))
    coins = F.size(F.try_variant_get("body", "$.data", "array<variant>"))
    reason = (F.when(F.col("body").isNull(), "unparsable").when(F.coalesce(coins, F.lit(-1)) < 0, "no_data")
              .when(coins == 0, "empty_data"))
    return rows.withColumn("reason", reason).where("reason is not null").select(
        "attempt", "response_id", F.date_trunc("hour", "fetched_at").alias("run_hour"), "reason",
        F.try_variant_get("body", "$.status.error_code", "bigint").alias("error_code"),
        F.try_variant_get("body", "$.status.error_message", "string").alias("error_message"))
