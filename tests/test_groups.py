"""Groups that are easily lost or split: null keys and equal ratios."""

import datetime as dt
from decimal import Decimal

from martlake.plans.exams import analytics, written
from martlake.plans.monitor import hourly

HOUR = dt.datetime(2025, 10, 16, 9)


def test_paid_lines_of_unknown_products_keep_their_viewers(spark):
    # Made-up day: one user pays for a product that the catalogue does not have.
    paid = spark.createDataFrame([(1, 7, 99, 2, Decimal("10.00"), HOUR)],
                                 "id long, user_id long, sku_id long, sku_num long,"
                                 " pay_amount decimal(16,2), create_time timestamp_ntz")
    empty = "id long, user_id {0}, sku_id long, sku_num long, create_time timestamp_ntz"
    favors = spark.createDataFrame([], empty.format("long"))
    carts = spark.createDataFrame([], empty.format("string"))
    views = spark.createDataFrame([(7, 99, HOUR)],
                                  "user_id long, sku_id long, view_time timestamp_ntz")
    skus = spark.createDataFrame([], "id long, dt date, operate_time timestamp_ntz, spu_id long,"
                                     " category3_id long, tm_id long, price decimal(16,2)")
    row, = hourly.conversion_by_category(favors, carts, paid, views, skus).collect()
    assert (row.category3_id, row.view_uc, row.view_pv, row.pay_uc) == (None, 1, 1, 1)
    assert row.pay_rate == 1


def _scores(spark):
    """Made-up students: the second has the first one's scores five times over."""
    marks = [(1, m) for m in ("87.50", "90.00", "78.50")]
    marks += [(2, m) for _, m in marks * 5] + [(3, "50.00"), (3, "60.00")]
    return spark.createDataFrame(
        [(k, s, f"s{s}", 1, "c1", "g1", "math" if s < 3 else "art", Decimal(m),
          dt.date(2025, 1, 1)) for k, (s, m) in enumerate(marks)],
        "score_id long, student_id long, student_name string, class_id long, class_name string,"
        " grade string, subject string, score decimal(5,2), exam_date date")


def test_equal_spreads_share_a_rank(spark):
    base = _scores(spark)
    for ranks in (analytics.volatility_rank(base), written.volatility_rank(base)):
        got = {r.student_name: r.rank for r in ranks.collect()}
        assert got["s1"] == got["s2"] and got["s3"] == 1


def test_teachers_count_every_score_once_per_class(spark):
    base = _scores(spark)
    teaching = spark.createDataFrame(
        [(1, "Li", 2010, 1, "math"), (1, "Li", 2010, 2, "math"), (2, "Wu", 2012, 1, "art")],
        "teacher_id long, teacher_name string, hire_year int, class_id long, subject string")
    passed = {r.teacher_name: (r.pass_score_total, r.rank)
              for r in written.pass_total_rank(base, teaching).collect()}
    assert passed == {"Li": (Decimal("3072.00"), 1), "Wu": (Decimal("60.00"), 2)}
    means = {r.teacher_name: (round(r.avg_score, 6), r.rank)
             for r in written.teacher_avg_rank(base, teaching).collect()}
    assert means == {"Li": (85.333333, 1), "Wu": (55.0, 2)}
