"""Hand-computed cases for the rules the reports, monitor and exam jobs must keep.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal


from martlake.plans.exams import analytics as ex
from martlake.plans.monitor import hourly
from martlake.plans.warehouse import reports, summaries

D = dt.date(2025, 10, 16)


def days(n):
    return D - dt.timedelta(days=n)


def test_traffic_rounding_and_truncation(spark):
    # 200 sessions on D: 29 with one page, the rest with 3 pages, 2.7 s mean dwell.
    rows = [(D, f"s{i}", f"m{i % 50}", "b", "m", "os", "v", "web",
             2700 if i % 2 == 0 else 2701, 1 if i < 29 else 3) for i in range(200)]
    sessions = spark.createDataFrame(
        rows, "date_id date, session_id string, mid_id string, brand string, model string, "
              "operate_system string, version_code string, channel string, "
              "during_time_1d long, page_count_1d long")
    got = {r.recent_days: r for r in reports.traffic_by_channel(sessions, D).collect()}
    one = got[1]
    assert one.bounce_rate == Decimal("0.15") and one.sv_count == 200 and one.uv_count == 50
    assert one.avg_duration_sec == 2 and one.avg_page_count == 2  # 2.71 pages truncate to 2
    backfill = reports.traffic_backfill(sessions, D, D).collect()
    assert sorted(map(tuple, backfill)) == sorted(
        map(tuple, reports.traffic_by_channel(sessions, D).collect()))


def _login_td(spark, rows):
    return spark.createDataFrame(rows, "user_id long, login_date_first date, "
                                       "login_date_last date, login_count_td long")


def test_churn_and_return_gaps(spark):
    today = _login_td(spark, [(1, days(30), days(6), 1), (2, days(30), days(7), 1),
                              (3, days(30), days(8), 1), (4, days(30), D, 2),
                              (5, days(30), D, 2), (6, D, D, 1)])
    yesterday = _login_td(spark, [(1, days(30), days(6), 1), (2, days(30), days(7), 1),
                                  (3, days(30), days(8), 1), (4, days(30), days(7), 1),
                                  (5, days(30), days(8), 1)])
    row = reports.user_change(today, yesterday, D).first()
    assert (row.user_churn_count, row.user_back_count) == (1, 1)


def test_retention_and_stats(spark):
    td = _login_td(spark, [(1, days(1), D, 2), (2, days(1), days(1), 1), (3, days(1), days(1), 1),
                           (4, days(7), D, 3), (5, days(8), D, 3), (6, D, D, 1)])
    ret = {r.create_date: r for r in reports.user_retention(td, D).collect()}
    assert set(ret) == {days(1), days(7)}
    assert ret[days(1)].retention_rate == Decimal("33.33") and ret[days(1)].retention_day == 1
    assert ret[days(7)].retention_rate == Decimal("100.00")
    stats = {r.recent_days: (r.new_user_count, r.active_user_count)
             for r in reports.user_stats(td, D).collect()}
    # First logins: users 1-3 on D-1, 4 on D-7, 5 on D-8, 6 on D.
    assert stats == {1: (1, 4), 7: (4, 6), 30: (6, 6)}
    empty = _login_td(spark, [(1, days(60), days(40), 1)])
    assert reports.user_stats(empty, D).count() == 0


def test_consecutive_streak_inside_week_only(spark):
    rows = [(1, d) for d in (days(7), days(6), days(5))]          # crosses D-6: not three inside
    rows += [(2, d) for d in (days(6), days(5), days(4))]         # inside
    rows += [(3, d) for d in (days(3), days(1), D)]                # gap
    rows += [(None, d) for d in (days(2), days(1), D)]             # no user
    user_1d = spark.createDataFrame(rows, "user_id long, date_id date")
    assert reports.consecutive_order_users(user_1d, D).first().order_continuously_user_count == 1


def test_line_counts_versus_order_counts(spark):
    lines = spark.createDataFrame(
        [(1, 10, 7, 5, D, 1, Decimal("2.00"), Decimal("0"), Decimal("0"), Decimal("2.00")),
         (2, 10, 7, 5, D, 2, Decimal("4.00"), Decimal("0"), Decimal("0"), Decimal("4.00"))],
        "id long, order_id long, user_id long, sku_id long, date_id date, sku_num long, "
        "split_original_amount decimal(16,2), split_activity_amount decimal(16,2), "
        "split_coupon_amount decimal(16,2), split_total_amount decimal(16,2)")
    skus = spark.createDataFrame([], "id long, dt date, operate_time timestamp_ntz, "
                                     "create_time timestamp_ntz, sku_name string, spu_id long, "
                                     "category3_id long, tm_id long")
    per_sku = summaries.user_sku_order_1d(lines, skus).first()
    per_user = summaries.user_order_1d(lines).first()
    assert (per_sku.order_count_1d, per_user.order_count_1d) == (2, 1)
    assert per_sku.sku_id == 5 and per_sku.sku_name is None
    assert per_sku.order_total_amount_1d == per_user.order_total_amount_1d == Decimal("6.00")


def test_page_path_last_step_targets_null(spark):
    t0 = dt.datetime(2025, 10, 16, 9)
    views = spark.createDataFrame(
        [("a", "home", None, t0, 5, D), ("a", "good_detail", "home", t0, 5, D),
         ("a", "cart", "good_detail", t0 + dt.timedelta(seconds=9), None, D),
         ("b", "home", None, t0, 1, D)],
        "session_id string, page_id string, last_page_id string, view_time timestamp_ntz, "
        "during_time long, date_id date")
    got = {(r.source, r.target): r.path_count for r in reports.page_path(views, D).collect()}
    assert got == {("step-1:good_detail", "step-2:home"): 1, ("step-2:home", "step-3:cart"): 1,
                   ("step-3:cart", "null"): 1, ("step-1:home", "null"): 1}
    assert sum(got.values()) == 4


def test_monitor_views_users_and_bands(spark):
    t = dt.datetime(2025, 10, 16, 10, 5)
    favors = spark.createDataFrame([(1, 100, 1, 1, t)], "id long, user_id long, sku_id long, "
                                                        "spu_id long, create_time timestamp_ntz")
    carts = spark.createDataFrame(
        [(1, " 100", 1, 2, t), (2, "guest_9", 1, 1, t), (3, "", 2, 1, t),
         (4, "100", 1, 1, t + dt.timedelta(minutes=1))],
        "id long, user_id string, sku_id long, sku_num long, create_time timestamp_ntz")
    paid = spark.createDataFrame(
        [(1, 50, 100, 1, 1, Decimal("60.00"), Decimal("60.00"), t)],
        "id long, order_id long, user_id long, sku_id long, sku_num long, "
        "order_price decimal(16,2), pay_amount decimal(16,2), create_time timestamp_ntz")
    views = hourly.implied_views(favors, carts, paid)
    got = {(r.user_id, r.sku_id, r.view_time) for r in views.collect()}
    assert views.count() == 4 and got == {(100, 1, t), (None, 1, t), (None, 2, t),
                                          (100, 1, t + dt.timedelta(minutes=1))}
    prod = {r.sku_id: r for r in hourly.product_hour(favors, carts, paid).collect()}
    assert (prod[1].favor_uc, prod[1].cart_uc, prod[1].cart_num, prod[1].pay_uc) == (1, 3, 4, 1)
    assert prod[2].cart_uc == 1  # empty text is a user text, null is not

    prices = ["50.00", "50.50", "51.00", "100.00", "100.01", "500.00", "500.01", None]
    skus = spark.createDataFrame(
        [(i + 1, D, None, Decimal(p) if p else None, 1, 1, 1) for i, p in enumerate(prices)],
        "id long, dt date, operate_time timestamp_ntz, price decimal(16,2), spu_id long, "
        "category3_id long, tm_id long")
    conv = hourly.conversion(hourly.product_hour(favors, carts, paid), hourly.view_hour(views),
                             skus)
    rates = {r.sku_id: r.pay_rate for r in conv.collect()}
    assert rates[1] == Decimal("1.0000")  # one payer, one known viewer (unknown ones not counted)
    assert rates[2] is None  # its only viewer is unknown
    bands = {r.price_band: r for r in hourly.price_band(conv, skus).collect()}
    assert {k: v.sku_count for k, v in bands.items()} == {
        "P1_0-50": 1, "P2_51-100": 3, "P3_101-200": 1, "P4_201-500": 1, "P5_501+": 1}
    assert bands["P1_0-50"].pay_amt == Decimal("60.00")
    assert bands["P1_0-50"].amt_ratio == Decimal("1.0000")
    assert bands["P5_501+"].amt_ratio == Decimal("0.0000")


def _base(spark, rows):
    students = spark.createDataFrame(
        [(1, "王伟", "男", 1, "一班", "高一", D), (2, "王伟", "女", 1, "一班", "高一", D),
         (3, "李娜", "女", 1, "一班", "高一", D), (4, "张敏", None, 2, "二班", "高一", D)],
        "student_id long, student_name string, gender string, class_id long, class_name string, "
        "grade string, enroll_date date")
    scores = spark.createDataFrame(
        [(i + 1, s, subj, Decimal(v) if v is not None else None, d)
         for i, (s, subj, v, d) in enumerate(rows)],
        "score_id long, student_id long, subject string, score decimal(5,2), exam_date date")
    return students, ex.exam_base(students, scores)


def test_exam_ties_namesakes_streaks_and_bands(spark):
    jan, feb, mar = dt.date(2025, 1, 10), dt.date(2025, 2, 10), dt.date(2025, 3, 10)
    students, base = _base(spark, [
        (1, "数学", "80.00", jan), (2, "数学", "80.00", jan), (3, "数学", "70.00", jan),
        (1, "数学", "85.00", feb), (1, "数学", "85.00", mar), (2, "数学", "81.00", feb),
        (2, "数学", "82.50", mar), (3, "数学", "60.00", feb), (3, "数学", None, mar),
        (4, "数学", "59.50", jan), (4, "数学", "80.00", mar)])
    ranks = {r.student_id: r.rank for r in ex.class_subject_rank(base).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 1}
    counts = {r.student_id: (r.exam_count, r.rank) for r in ex.count_rank(base).collect()}
    assert counts == {1: (3, 1), 2: (3, 1), 3: (2, 3), 4: (2, 3)}
    streaks = [(r.student_id, r.score_sequence) for r in ex.rising_streaks(base).collect()]
    assert streaks == [(2, "80.00,81.00,82.50")]  # student 1's equal scores break the run
    bands = {(r.class_id, r.score_band): r.student_count for r in ex.score_bands(base).collect()}
    assert bands[(1, "80-100")] == 2 and bands[(1, "60-80")] == 1 and bands[(1, "0-60")] == 0
    assert bands[(2, "60-80")] == 1  # mean 69.75
    mom = {(r.class_id, r.exam_month): r.prev_avg_score
           for r in ex.month_over_month(base).collect()}
    assert mom[(2, dt.date(2025, 1, 1))] is None and mom[(2, dt.date(2025, 3, 1))] is None
    assert mom[(1, dt.date(2025, 3, 1))] == (85.0 + 81.0 + 60.0) / 3
    shares = {(r.class_id, r.gender): r.share for r in ex.gender_share(students, base).collect()}
    assert shares == {(1, "男"): 1 / 3, (1, "女"): 2 / 3, (2, None): 1.0}
    med = {r.subject: r.median_score for r in ex.median_by_grade_subject(base).collect()}
    assert med["数学"] == 80.0
    top = ex.top_decile(base).collect()
    assert [(r.student_id, r.rank) for r in top] == [(1, 1)]
    by_name = {(r.class_name, r.student_name): r.rank
               for r in ex.score_global_rank(base).collect()}
    assert by_name[("一班", "王伟")] == 1  # namesakes merge when grouped by name


def test_top_band_drop_alert(spark):
    schema = "price_band string, pay_num long, pay_amt decimal(16,2), sku_count long, " \
             "amt_ratio decimal(38,4)"
    today = spark.createDataFrame([("P5_501+", 1, Decimal("79.99"), 1, None)], schema)
    yesterday = spark.createDataFrame([("P5_501+", 1, Decimal("100.00"), 1, None)], schema)
    flat = spark.createDataFrame([("P5_501+", 1, Decimal("80.00"), 1, None)], schema)
    conv = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 10, 16, 9), Decimal("0.0499")),
         (2, 1, dt.datetime(2025, 10, 16, 9), Decimal("0.0500")),
         (3, 1, dt.datetime(2025, 10, 16, 9), None)],
        "sku_id long, spu_id long, hour_dt timestamp_ntz, pay_rate decimal(38,4)")
    got = {(r.alert_type, r.sku_id): r.metric
           for r in hourly.alerts(conv, today, yesterday, D).collect()}
    assert got == {("low_conversion", 1): Decimal("0.0499"),
                   ("top_band_drop", None): Decimal("0.7999")}
    assert {r.alert_type for r in hourly.alerts(conv, flat, yesterday, D).collect()} == \
        {"low_conversion"}


def test_full_product_dimension(spark):
    from martlake.plans.warehouse import dimensions as dims
    # Made-up catalogue and lookups: SKU 1 is fully linked, SKU 2 has a broken category chain
    # and no attributes, SKU 1 repeats an attribute row.
    skus = spark.createDataFrame(
        [(1, 10, Decimal("9.90"), "phone", "d", Decimal("0.20"), 100, 300, "img", True,
          dt.datetime(2025, 1, 1), None, D),
         (2, 11, Decimal("5.00"), "case", "d", Decimal("0.10"), 101, 399, "img", False,
          dt.datetime(2025, 1, 1), None, D)],
        "id long, spu_id long, price decimal(16,2), sku_name string, sku_desc string, "
        "weight decimal(16,2), tm_id long, category3_id long, sku_default_img string, "
        "is_sale boolean, create_time timestamp_ntz, operate_time timestamp_ntz, dt date")
    spus = spark.createDataFrame([(10, "Phone X", D), (11, "Case Y", D)],
                                 "id long, spu_name string, dt date")
    c3 = spark.createDataFrame([(300, "Phones", 20, D), (399, "Cases", 29, D)],
                               "id long, name string, category2_id long, dt date")
    c2 = spark.createDataFrame([(20, "Mobile", 1, D)], "id long, name string, category1_id long, dt date")
    c1 = spark.createDataFrame([(1, "Electronics", D)], "id long, name string, dt date")
    tm = spark.createDataFrame([(100, "Acme", D), (101, "Bolt", D)], "id long, tm_name string, dt date")
    attrs = spark.createDataFrame(
        [(1, 7, 70, "color", "black", D), (1, 7, 70, "color", "black", D),
         (1, 8, 80, "ram", "8GB", D)],
        "sku_id long, attr_id long, value_id long, attr_name string, value_name string, dt date")
    sale = spark.createDataFrame([(1, 5, 50, "size", "L", D)],
                                 "sku_id long, sale_attr_id long, sale_attr_value_id long, "
                                 "sale_attr_name string, sale_attr_value_name string, dt date")
    got = {r.id: r for r in dims.dim_sku_full(skus, spus, c3, c2, c1, tm, attrs, sale, D).collect()}
    one, two = got[1], got[2]
    assert (one.spu_name, one.category3_name, one.category2_name, one.category1_name,
            one.tm_name) == ("Phone X", "Phones", "Mobile", "Electronics", "Acme")
    assert [tuple(a) for a in one.sku_attr_values] == [(7, 70, "color", "black"),
                                                       (8, 80, "ram", "8GB")]
    assert len(one.sku_sale_attr_values) == 1
    assert (two.category3_name, two.category2_name, two.category1_name) == ("Cases", None, None)
    assert two.sku_attr_values is None and two.sku_sale_attr_values is None


def test_province_without_region_keeps_its_row(spark):
    from martlake.plans.warehouse import dimensions as dims
    # Made-up provinces: one whose region is missing from the region list.
    provinces = spark.createDataFrame([(1, "A", 1, "01", "CN-01", "CN-1"), (2, "B", 9, "02",
                                                                            "CN-02", "CN-2")],
                                      "id long, name string, region_id long, area_code string, "
                                      "iso_code string, iso_3166_2 string")
    regions = spark.createDataFrame([(1, "East")], "id long, region_name string")
    got = {r.id: r.region_name for r in dims.dim_province(provinces, regions).collect()}
    assert got == {1: "East", 2: None}


def test_earliest_view_reading_and_custom_buckets(spark):
    t = dt.datetime(2025, 10, 16, 10, 5)
    favors = spark.createDataFrame([(1, 100, 1, 1, t + dt.timedelta(minutes=3))],
                                   "id long, user_id long, sku_id long, spu_id long, "
                                   "create_time timestamp_ntz")
    carts = spark.createDataFrame([(1, "100", 1, 1, t), (2, None, 1, 1, t)],
                                  "id long, user_id string, sku_id long, sku_num long, "
                                  "create_time timestamp_ntz")
    paid = spark.createDataFrame([], "id long, order_id long, user_id long, sku_id long, "
                                     "sku_num long, order_price decimal(16,2), "
                                     "pay_amount decimal(16,2), create_time timestamp_ntz")
    views = hourly.implied_views(favors, carts, paid, earliest=True).collect()
    assert sorted((r.user_id is None, r.view_time) for r in views) == [(False, t), (True, t)]
    conv = spark.createDataFrame([(0, Decimal("0.00")), (5, Decimal("50.00"))],
                                 "pay_num long, pay_amt decimal(16,2)")
    got = {(r.interval_type, r.interval_name): r.row_count for r in hourly.order_interval(
        conv, [("none", 0), ("some", 1)], [("low", 0), ("high", 10)]).collect()}
    assert got == {("pay_num", "none"): 1, ("pay_num", "some"): 1, ("pay_amt", "low"): 1,
                   ("pay_amt", "high"): 1}


def test_orphan_promotion_rule_and_rule_text(spark):
    from martlake.plans.warehouse import dimensions as dims
    # Made-up promotion rules: rule 2 points at a campaign that does not exist; rule 3 has an
    # unknown type code.
    rules = spark.createDataFrame(
        [(1, 10, "3101", Decimal("100.00"), None, Decimal("20.00"), None, 1),
         (2, 99, "3103", None, None, None, Decimal("8.50"), 1),
         (3, 10, "3199", Decimal("1.00"), 1, Decimal("1.00"), Decimal("9.00"), 1)],
        "id long, activity_id long, activity_type string, condition_amount decimal(16,2), "
        "condition_num long, benefit_amount decimal(16,2), benefit_discount decimal(16,2), "
        "benefit_level long")
    info = spark.createDataFrame([(10, "Autumn", "3101", "", None, None, None)],
                                 "id long, activity_name string, activity_type string, "
                                 "activity_desc string, start_time timestamp_ntz, "
                                 "end_time timestamp_ntz, create_time timestamp_ntz")
    dic = spark.createDataFrame([("3101", "满额减", "31"), ("3103", "打折", "31")],
                                "dic_code string, dic_name string, parent_code string")
    got = {r.activity_rule_id: r for r in dims.dim_activity(rules, info, dic).collect()}
    assert got[1].activity_id == 10 and got[1].benefit_rule == "满100.00元减20.00元"
    assert got[2].activity_id is None and got[2].activity_name is None
    assert got[2].benefit_rule == "打8.50折" and got[2].activity_type_name == "打折"
    assert got[3].benefit_rule is None and got[3].activity_type_name is None
