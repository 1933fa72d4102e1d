"""Time labels, team display names, global numbering and the listing's latest record."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import discovery
from matchlens.operators.ordering import sequence_number


@pytest.mark.parametrize("ts", [0, 1, 59, 86399, 86400, 1781478928, 1785357662, 951782400, 4102444799])
def test_utc_labels(spark, ts):
    row = spark.range(1).select(
        discovery.utc_date(F.lit(ts).cast("bigint")).alias("d"),
        discovery.utc_minute_label(F.lit(ts).cast("bigint")).alias("m"),
    ).collect()[0]
    when = dt.datetime.fromtimestamp(ts, dt.timezone.utc)
    assert row.d == when.strftime("%Y-%m-%d")
    assert row.m == when.strftime("%Y-%m-%d %H:%M UTC")


def test_team_display(spark):
    rows = [("A", 1), ("", 5), (None, 7), ("", 0), (None, None), ("  padded ", 3)]
    df = spark.createDataFrame(rows, "n string, i bigint")
    got = [r.t for r in df.select(discovery.team_display(F.col("n"), F.col("i")).alias("t")).collect()]
    assert got == ["A", "Team 5", "Team 7", "Unknown", "Unknown", "  padded "]


def test_sequence_number_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 0, rnd.randint(1, 50)]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "start_time bigint, match_id bigint").repartition(7)
    order = discovery.start_order()
    got = sorted((r.seq, r.match_id) for r in sequence_number(df, order, "seq").collect())
    want = sorted((r.seq, r.match_id) for r in df.withColumn("seq", F.row_number().over(Window.orderBy(*order))).collect())
    assert got == want


def test_latest_record_wins(spark):
    t0 = dt.datetime(2026, 7, 1)
    rows = [
        (1, t0, 0, '{"match_id": 5, "start_time": 100, "radiant_team_name": "old"}'),
        (1, t0 + dt.timedelta(days=1), 3, '{"match_id": 5, "start_time": 0, "radiant_team_name": "new"}'),
        (1, t0 + dt.timedelta(days=1), 1, '{"match_id": 5, "start_time": 0, "radiant_team_name": "first"}'),
        (1, t0, 1, '{"match_id": 6}'),
    ]
    lst = {r.match_id: r for r in discovery.listing(spark.createDataFrame(rows, schemas.LEAGUE_MATCHES)).collect()}
    assert lst[5].radiant_team_name == "first" and lst[5].start_time == 0
    assert lst[6].start_time is None
    sel = {r.match_id: r for r in discovery.select_matches(spark.createDataFrame(rows, schemas.LEAGUE_MATCHES)).collect()}
    assert sel[5].start_time is None and sel[5].match_date is None
