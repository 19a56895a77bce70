"""Feed parsing and daily tables on small hand-built landings (all payloads are made up for the test)."""

import datetime as dt

from rigledger.operators import network as network_ops
from rigledger.operators import prices
from rigledger.sources.candles import candle_rows
from rigledger.sources.market_chart import market_ticks
from rigledger.sources.network_chart import network_points

MS = 86_400_000
D0 = 1640995200000  # 2022-01-01 00:00 UTC


def ts(day, extra_ms=0):
    return dt.datetime(2022, 2, day, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=extra_ms)


def market(spark, rows):
    return spark.createDataFrame(rows, "pull_id long, fleet_id long, landed_at timestamp,"
                                       " http_status int, payload string")


def test_market_ticks_shapes_and_quarantine(spark):
    good = '{ "total_volumes":[[%d, 3e10]], "prices" : [[%d, 100.5], [%d, null]] }' % (D0, D0, D0 + MS)
    df = market(spark, [
        (1, 7, ts(1), 200, good), (1, 7, ts(1), 200, good),  # landed twice
        (2, 7, ts(2), 429, None), (3, 7, ts(3), 200, '{"prices": [[1, 2'),
        (4, 7, ts(4), 200, '[1, 2]')])
    rows = sorted(tuple(r) for r in market_ticks(df).select("pull_id", "series", "position",
                                                            "timestamp_ms", "value").collect())
    assert rows == [(1, "price", 0, D0, 100.5), (1, "price", 1, D0 + MS, None),
                    (1, "volume", 0, D0, 3e10)]


def test_daily_price_chart_latest_pull_and_first_instant(spark):
    p1 = '{"prices": [[%d, 100], [%d, 101]], "total_volumes": [[%d, 5], [%d, 6]]}' % (
        D0, D0 + 1000, D0, D0 + 1000)
    p2 = '{"prices": [[%d, 200]], "total_volumes": [[%d, 7]]}' % (D0, D0)  # later revision
    p3 = '{"prices": [[%d, 300]], "total_volumes": []}' % (D0 + MS,)   # no volume: dropped
    df = market(spark, [(1, 7, ts(1), 200, p1), (2, 7, ts(2), 200, p2), (3, 7, ts(3), 200, p3)])
    rows = [tuple(r) for r in prices.daily_price_chart(market_ticks(df, dedupe=False)).collect()]
    assert rows == [(7, dt.date(2022, 1, 1), 200.0, 7)]


def test_candles_last_valid_close_and_volume(spark):
    def candle(open_ms, close, vol):
        return (f'[{open_ms}, "1", "2", "0.5", {close}, "9", {open_ms + MS - 1}, {vol}, 5, "1", "2",'
                ' "0"]')
    page1 = "[" + ",".join([candle(D0, '"100"', '"10.5"'), candle(D0, '"x"', '"x"')]) + "]"
    page2 = "[" + candle(D0 + MS, '"7e1"', '""') + "]"
    df = spark.createDataFrame(
        [(1, 9, ts(1), 1, page1), (1, 9, ts(1), 1, page1), (2, 9, ts(1), 2, page2),
         (3, 9, ts(1), 3, "not json")],
        "page_id long, fleet_id long, landed_at timestamp, page_no int, payload string")
    rows = sorted(tuple(r) for r in prices.daily_price_candles(candle_rows(df)).collect())
    assert rows == [(9, dt.date(2022, 1, 1), 100.0, 10), (9, dt.date(2022, 1, 2), 70.0, 0)]


def test_price_fallback_never_mixes(spark):
    schema = "fleet_id long, date date, btc_price_usd double, volume_usd long"
    chart = spark.createDataFrame([(1, dt.date(2022, 1, 1), 1.0, 1)], schema)
    cand = spark.createDataFrame([(1, dt.date(2022, 1, 2), 2.0, 2), (2, dt.date(2022, 1, 2), 3.0, 3)],
                                 schema)
    rows = sorted(tuple(r) for r in prices.price_with_fallback(chart, cand).collect())
    assert rows == [(1, dt.date(2022, 1, 1), 1.0, 1, "market_chart"),
                    (2, dt.date(2022, 1, 2), 3.0, 3, "candles")]


def test_network_pairs_repeated_dates_and_drops_single_metric(spark):
    s0 = D0 // 1000
    h = '{"values": [{"x": %d, "y": 1.5e8}, [%d, "1.6e8"], {"x": "%d", "y": "n/a"}]}' % (
        s0, s0 + 43200, s0 + 86400)
    d = '{"values": [[%d, 2e13], {"x": %d, "y": 3e13}]}' % (s0, s0 + 43200)
    only_h = '{"values": [[%d, 1e8]]}' % (s0 + 4 * 86400,)
    df = spark.createDataFrame(
        [(1, 5, "hash-rate", ts(1), 200, h), (2, 5, "difficulty", ts(1), 200, d),
         (3, 5, "hash-rate", ts(2), 200, only_h), (4, 5, "difficulty", ts(3), 503, None),
         (5, 5, "difficulty", ts(3), 200, '{"status": "ok"}')],
        "pull_id long, fleet_id long, metric string, landed_at timestamp, http_status int,"
        " payload string")
    rows = sorted(tuple(r) for r in network_ops.network_history(network_points(df)).collect())
    day = dt.date(2022, 1, 1)
    assert rows == [(5, day, 1.5e8, 2e13), (5, day, 1.5e8, 3e13), (5, day, 1.6e8, 2e13),
                    (5, day, 1.6e8, 3e13)]
