"""Laws that tie the layers together, checked on the sf0.01 extracts."""

import datetime as dt

from pyspark.sql import functions as F

from martlake.plans.monitor import jobs as monitor
from martlake.plans.warehouse import jobs as warehouse
from martlake.sources.extracts import read_extract

D = dt.date(2025, 10, 16)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_amounts_agree_across_order_layers(spark, sf001):
    lines = warehouse.order_detail_fact(spark, sf001)
    per_sku = warehouse.user_sku_order_1d(spark, sf001)
    per_user = warehouse.user_order_1d(spark, sf001)
    per_province = warehouse.province_order_1d(spark, sf001)
    for line_col, daily_col in (("split_original_amount", "order_original_amount_1d"),
                                ("split_activity_amount", "activity_reduce_amount_1d"),
                                ("split_coupon_amount", "coupon_reduce_amount_1d"),
                                ("split_total_amount", "order_total_amount_1d")):
        want = _total(lines, line_col)
        assert _total(per_sku, daily_col) == want
        assert _total(per_user, daily_col) == want
        assert _total(per_province, daily_col) == want
    td = warehouse.user_order_td(spark, sf001)
    upto = per_user.where((F.col("date_id") <= F.lit(D)) & F.col("user_id").isNotNull())
    assert _total(td, "total_amount_td") == _total(upto, "order_total_amount_1d")
    assert _total(td, "order_count_td") == _total(upto, "order_count_1d")


def test_seven_days_never_exceed_thirty(spark, sf001):
    nd = warehouse.user_sku_order_nd(spark, sf001)
    for measure in ("order_count", "order_num", "order_original_amount", "order_total_amount"):
        assert nd.where(F.col(f"{measure}_7d") > F.col(f"{measure}_30d")).count() == 0
    prov = warehouse.province_order_nd(spark, sf001)
    assert prov.where(F.col("order_count_7d") > F.col("order_count_30d")).count() == 0


def test_page_path_counts_every_view_of_the_day(spark, sf001):
    views = warehouse.page_view_fact(spark, sf001).where(F.col("date_id") == F.lit(D)).count()
    assert _total(warehouse.page_path(spark, sf001), "path_count") == views


def test_monitor_histograms_and_bands_add_up_to_the_headline(spark, sf001):
    head = monitor.monitor_headline(spark, sf001).first()
    conv_rows = monitor.monitor_conversion(spark, sf001).count()
    hist = monitor.monitor_order_interval(spark, sf001)
    for kind in ("pay_num", "pay_amt"):
        part = hist.where(F.col("interval_type") == kind)
        assert _total(part, "row_count") == conv_rows
        assert _total(part, "pay_amt") == head.pay_amt
    bands = monitor.monitor_price_band(spark, sf001)
    assert bands.count() == 5
    # SKUs without a catalogue price belong to no band; everything else is in one band.
    priced = read_extract(spark, sf001, "sku_info").where(F.col("price").isNotNull()) \
        .select(F.col("id").alias("sku_id")).distinct()
    conv = monitor.monitor_conversion(spark, sf001)
    unpriced = conv.join(priced, "sku_id", "left_anti").agg(
        F.coalesce(F.sum("pay_amt"), F.lit(0))).first()[0]
    assert _total(bands, "pay_amt") + unpriced == head.pay_amt


def test_login_laws(spark, sf001):
    td = warehouse.user_login_td(spark, sf001)
    assert td.where(F.col("login_date_last") < F.col("login_date_first")).count() == 0
    assert td.where(F.col("login_count_td") < 1).count() == 0
    stats = {r.recent_days: r for r in warehouse.user_stats(spark, sf001).collect()}
    counts = [stats[n].active_user_count for n in sorted(stats)]
    assert counts == sorted(counts)
    assert all(r.new_user_count <= r.active_user_count for r in stats.values())


def test_rows_after_the_day_change_no_to_date_result(spark, sf001):
    before = warehouse.user_order_td(spark, sf001, D - dt.timedelta(days=3))
    assert before.where(F.col("order_date_last") > F.lit(D - dt.timedelta(days=3))).count() == 0
    flow = warehouse.trade_flow_fact(spark, sf001, D)
    assert flow.where(F.col("order_time") >= F.lit(D + dt.timedelta(days=1))
                      .cast("timestamp_ntz")).count() == 0
    assert flow.where((F.col("part_dt") != F.lit(dt.date(9999, 12, 31)))
                      & (F.col("part_dt") > F.lit(D))).count() == 0
