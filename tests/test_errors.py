"""Error reports, exact JSON and undefined correlations on hand-made rows; the broken bodies are made up for the test."""

import datetime as dt
from moodtick.operators import errors
from moodtick.plans import dashboard, errors as jobs
from moodtick.sources.candles import read_candles
from moodtick.sources.listings import flatten_listings, listing_tags, parse_responses

AT = dt.datetime(2024, 1, 2, 3, 4)


def test_candle_errors_name_reason_code_and_message(spark):
    bodies = ['[[1, "2"]]', "[]", '[[1, "2"]] and more', '{"code": -1121, "msg": "Invalid \\u0041"}', "{}", "", "<html>", "[1]", "7", "[[1]], [[2]]"]
    rows = spark.createDataFrame([(1, i, "BTCUSDT", AT, b) for i, b in enumerate(bodies)],
                                 "attempt int, response_id long, symbol string, fetched_at timestamp, payload string")
    found = {r.response_id: (r.reason, r.error_code, r.error_message) for r in errors.candle_errors(rows).collect()}
    no = (None, None)
    assert found == {2: ("unparsable", *no), 3: ("error_object", -1121, "Invalid A"), 4: ("error_object", *no), 5: ("unparsable", *no),
                     6: ("unparsable", *no), 7: ("not_candles", *no), 8: ("not_candles", *no), 9: ("unparsable", *no)}
    assert [r.response_id for r in read_candles(rows).collect()] == [0]


def test_listing_errors_look_at_coins_not_at_the_status(spark):
    bodies = ['{"status": {"error_code": 5}, "data": [{"id": 1}]}', '{"status": {"error_code": 0, "error_message": null}, "data": []}',
              '{"status": {"error_code": 1008, "error_message": "Too many"}, "data": null}', "[]", '{"data": {}}', '{"data": [1]} x']
    rows = spark.createDataFrame([(2, i, AT, b) for i, b in enumerate(bodies)], "attempt int, response_id long, fetched_at timestamp, json_data string")
    found = {r.response_id: (r.reason, r.error_code, r.error_message) for r in errors.listing_errors(rows).collect()}
    assert found == {1: ("empty_data", 0, None), 2: ("no_data", 1008, "Too many"), 3: ("no_data", None, None), 4: ("no_data", None, None),
                     5: ("unparsable", None, None)}


def test_reports_cover_first_calls_and_retries(spark, small_root):
    for report in (jobs.candle_error_report, jobs.listing_error_report):
        rows = report(spark, small_root)
        assert rows.where("attempt = 2").count() > 0 and rows.count() == rows.select("attempt", "response_id").distinct().count()


def test_constant_prices_have_no_correlation(spark, monkeypatch):
    hours = spark.createDataFrame([(2024, 1, 1, h, 0.1 * h, 5.0) for h in range(5)],
                                  "year int, month int, day int, hour int, average_compound_score double, price double")
    monkeypatch.setattr(dashboard.wh, "final_tweets", lambda *_: None)
    monkeypatch.setattr(dashboard.wh, "final_market", lambda *_: None)
    monkeypatch.setattr(dashboard.views, "price_vs_sentiment", lambda *_: hours)
    row = dashboard.sentiment_price_correlation(spark, "unused").first()
    assert (row.hours, row.price_correlation, row.next_hour_correlation) == (5, None, None)
