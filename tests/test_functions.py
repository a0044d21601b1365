"""Column functions: exact rounding, zone-free local time, masking and price text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlake.functions.masking import mask_email, mask_name, mask_phone
from martlake.functions.numbers import ratio_half_up, truncated_mean
from martlake.functions.timecols import hour_start, local_time_from_epoch_ms


def test_ratio_half_up_is_exact(spark):
    rows = spark.createDataFrame(
        [(29, 200), (1, 3), (2, 3), (1, 8), (5, 0), (0, 7), (None, 4)], "n long, d long")
    got = rows.select(ratio_half_up("n", "d", 2).alias("r")).collect()
    assert [r.r for r in got] == [Decimal("0.15"), Decimal("0.33"), Decimal("0.67"),
                                  Decimal("0.13"), None, Decimal("0.00"), None]


def test_ratio_of_money_and_percent(spark):
    rows = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00"))],
                                 "a decimal(16,2), b decimal(16,2)")
    out = rows.select(ratio_half_up("a", "b", 4, scale=2).alias("r"),
                      ratio_half_up("a", "b", 2, scale=2, factor=100).alias("p")).first()
    assert out.r == Decimal("0.3333") and out.p == Decimal("33.33")


def test_truncated_mean(spark):
    rows = spark.createDataFrame([(27, 10), (-27, 10), (2999, 1)], "t long, c long")
    got = rows.select(truncated_mean("t", "c").alias("m"),
                      truncated_mean("t", "c", 1000).alias("s")).collect()
    assert [(r.m, r.s) for r in got] == [(2, 0), (-2, 0), (2999, 2)]


def test_local_time_crosses_midnight_at_16_utc(spark):
    late = int(dt.datetime(2025, 10, 15, 15, 59, 59, 999000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = spark.createDataFrame([(late,), (late + 1,)], "ts long")
    got = rows.select(local_time_from_epoch_ms("ts").alias("t")).withColumn(
        "d", F.to_date("t")).withColumn("h", hour_start("t")).collect()
    assert got[0].t == dt.datetime(2025, 10, 15, 23, 59, 59, 999000)
    assert got[0].d == dt.date(2025, 10, 15) and got[1].d == dt.date(2025, 10, 16)
    assert got[0].h == dt.datetime(2025, 10, 15, 23) and got[1].h == dt.datetime(2025, 10, 16)


def test_local_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        t = spark.range(1).select(local_time_from_epoch_ms(F.lit(0)).alias("t")).first().t
        assert t == dt.datetime(1970, 1, 1, 8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_masking_rules(spark):
    # Made-up phone numbers and addresses covering each validity rule.
    phones = ["13912345678", "15412345678", "14212345678", "14312345678", "19412345678",
              "1391234567", " 13912345678", "16212345678", "16312345678", "17812345678",
              "17912345678", None]
    want_phone = ["139*", None, None, None, None, None, None, "162*", None, "178*", None, None]
    emails = ["ab_c-1@mail.example.com", "a.b@mail.example.com", "abc@localhost", "abc.mail.com",
              None, "x@a.b.c"]
    want_email = ["*@mail.example.com", None, None, None, None, "*@a.b.c"]
    names = ["张三", "𠀋x", None, "Li "]
    want_name = ["张*", "𠀋*", None, "L*"]
    df = spark.createDataFrame([(p,) for p in phones], "v string")
    assert [r[0] for r in df.select(mask_phone("v")).collect()] == want_phone
    df = spark.createDataFrame([(e,) for e in emails], "v string")
    assert [r[0] for r in df.select(mask_email("v")).collect()] == want_email
    df = spark.createDataFrame([(n,) for n in names], "v string")
    assert [r[0] for r in df.select(mask_name("v")).collect()] == want_name


def test_cycle_times_ignore_the_session_zone(spark):
    from martlake.plans.warehouse.reports import trade_flow_cycle_times
    # Made-up order across the 2025-03-09 US daylight-saving change.
    flow = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 1, 0), dt.datetime(2025, 3, 9, 4, 0),
          dt.datetime(2025, 3, 10, 4, 0), dt.date(2025, 3, 10))],
        "order_time timestamp_ntz, payment_time timestamp_ntz, finish_time timestamp_ntz, "
        "finish_date_id date")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = trade_flow_cycle_times(flow).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.avg_hours_to_payment, row.avg_hours_payment_to_finish) == (3.0, 24.0)
