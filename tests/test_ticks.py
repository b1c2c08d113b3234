"""Tick decoding and validation on messages built here (made up for the tests)."""

import datetime as dt

from fxpulse.operators.ticks import raw_tick_rows, spot_quotes_to_ticks, tick_messages, validate_ticks
from fxpulse.sources.tick_feed import decode_tick_feed

T0 = dt.datetime(2024, 1, 15, 8, 0, tzinfo=dt.timezone.utc)
VALID = '{"coin": "BTC", "price_usd": 45000.5, "pair": "BTC/USD", "timestamp": "2024-01-15T08:00:00+00:00", "source": "coinbase_stream"}'

CASES = [
    ("valid", VALID, None),
    ("no_source", '{"coin": "BTC", "price_usd": 45000.5, "pair": "BTC/USD", "timestamp": "2024-01-15T08:00:00+00:00"}', None),
    ("legacy", '{"coin": "BTC", "price_usd": 45000.5, "timestamp": "2024-01-15T08:00:00"}', "missing_field"),
    ("null_pair", VALID.replace('"BTC/USD"', "null"), "missing_field"),
    ("null_price", VALID.replace("45000.5", "null"), "missing_field"),
    ("zero_price", VALID.replace("45000.5", "0"), "invalid_price"),
    ("negative_price", VALID.replace("45000.5", "-1"), "invalid_price"),
    ("nan_price", VALID.replace("45000.5", "NaN"), "invalid_price"),
    ("inf_price", VALID.replace("45000.5", "Infinity"), "invalid_price"),
    ("doge", VALID.replace('"BTC"', '"DOGE"'), "unknown_coin"),
    ("doge_zero", VALID.replace('"BTC"', '"DOGE"').replace("45000.5", "0"), "invalid_price"),
    ("lower_coin", VALID.replace('"BTC"', '"btc"'), "unknown_coin"),
    ("spaced_coin", VALID.replace('"BTC"', '" BTC"'), "unknown_coin"),
    ("zero_width", VALID.replace('"BTC"', '"BTC\\u200b"'), "unknown_coin"),
    ("bad_time", VALID.replace("2024-01-15T08:00:00+00:00", "bad"), "bad_timestamp"),
    ("time_only", VALID.replace("2024-01-15T08:00:00+00:00", "08:00:00"), "bad_timestamp"),
    ("year_only", VALID.replace("2024-01-15T08:00:00+00:00", "2024"), "bad_timestamp"),
    ("text_price", VALID.replace("45000.5", '"45000.5"'), "malformed"),
    ("number_coin", VALID.replace('"BTC"', "12"), "malformed"),
    ("not_json", '{"coin": "BTC", "price_usd": 1', "malformed"),
    ("array", "[45000.5]", "malformed"),
    ("null_value", None, "malformed"),
    ("date_only", VALID.replace("2024-01-15T08:00:00+00:00", "2024-01-15"), None),
    ("offset", VALID.replace("+00:00", "+01:00"), None),
    ("extra_field", VALID[:-1] + ', "debug": "xxxx", "volume_24h": 5}', None),
]


def _feed(spark, rows):
    data = [(0, i, "BTC", v, T0 + dt.timedelta(seconds=i), "prices") for i, (_, v, _) in enumerate(rows)]
    return spark.createDataFrame(
        data, "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, broker_time timestamp, topic string"
    )


def test_each_message_gets_its_first_reason(spark):
    out = {r.kafka_offset: r for r in validate_ticks(decode_tick_feed(_feed(spark, CASES))).collect()}
    assert len(out) == len(CASES)
    for i, (name, _, reason) in enumerate(CASES):
        assert out[i].reject_reason == reason, name
        assert (out[i].event_time is None) == (reason is not None), name


def test_times_and_default_source(spark):
    out = {r.kafka_offset: r for r in validate_ticks(decode_tick_feed(_feed(spark, CASES))).collect()}
    names = [c[0] for c in CASES]
    assert out[names.index("no_source")].source == "coinbase_stream"
    assert out[names.index("date_only")].event_time == dt.datetime(2024, 1, 15, 0, 0)
    assert out[names.index("offset")].event_time == dt.datetime(2024, 1, 15, 7, 0)
    assert out[names.index("valid")].event_time == dt.datetime(2024, 1, 15, 8, 0)


def test_decoded_nan_price_is_a_number(spark):
    rows = [c for c in CASES if c[0] == "nan_price"]
    r = decode_tick_feed(_feed(spark, rows)).collect()[0]
    assert not r.malformed and r.price_usd != r.price_usd


def test_copies_count_once_and_redeliveries_twice(spark):
    feed = _feed(spark, [("a", VALID, None), ("b", VALID, None)])
    copy = feed.where("kafka_offset = 0")
    validated = validate_ticks(decode_tick_feed(feed.unionByName(copy)))
    assert validated.count() == 2
    assert raw_tick_rows(validated).count() == 2


def test_accepted_plus_rejected_equals_messages(spark):
    validated = validate_ticks(decode_tick_feed(_feed(spark, CASES)))
    accepted = validated.where("reject_reason is null").count()
    rejected = validated.where("reject_reason is not null").count()
    assert accepted + rejected == len(CASES)


def test_raw_price_rounds_half_up(spark):
    feed = _feed(spark, [("p", VALID.replace("45000.5", "0.1234565"), None)])
    r = raw_tick_rows(validate_ticks(decode_tick_feed(feed))).collect()[0]
    assert str(r.price_usd) == "0.123457"


def test_spot_ticks_round_trip_through_messages(spark):
    # Spot responses made up for the test.
    rows = [
        (1, "BTC", T0, 200, '{"data":{"amount":"45000.50","base":"BTC","currency":"USD"}}', 1),
        (2, "ETH", T0, 200, '{"data":{"amount":"n/a","base":"ETH","currency":"USD"}}', 1),
        (3, "SOL", T0, 429, None, 1),
        (4, "SOL", T0, 200, '{"data":{"amount":"0","base":"SOL","currency":"USD"}}', 2),
        (4, "SOL", T0, 200, '{"data":{"amount":"0","base":"SOL","currency":"USD"}}', 2),
        (5, "ETH", T0, 200, '{"errors":[]}', 1),
        (6, "ETH", T0, 200, '{"data":{"amount":-2.5,"base":"ETH","currency":"USD"}}', 3),
    ]
    responses = spark.createDataFrame(
        rows, "response_id bigint, coin string, requested_at timestamp, status_code int, body string, attempt int"
    )
    ticks = spot_quotes_to_ticks(responses)
    got = {r.response_id: r.price_usd for r in ticks.collect()}
    assert got == {1: 45000.5, 4: 0.0, 6: -2.5}
    messages = tick_messages(ticks)
    feed = messages.selectExpr(
        "0 as kafka_partition", "response_id as kafka_offset", "msg_key", "msg_value",
        "timestamp'2024-01-15 08:00:00' as broker_time", "'prices' as topic",
    )
    back = {r.kafka_offset: r for r in decode_tick_feed(feed).collect()}
    assert back[1].coin == "BTC" and back[1].price_usd == 45000.5 and back[1].pair == "BTC/USD"
    assert back[1].source == "coinbase_stream" and not back[1].malformed
    v = {r.kafka_offset: r for r in validate_ticks(decode_tick_feed(feed)).collect()}
    assert v[1].event_time == dt.datetime(2024, 1, 15, 8, 0)
