"""Exam analytics over a school's roster and exam results.

The base is every present score (non-null), one per score id, joined to its student's class
and grade. Groups use ids, never names, unless a query is explicitly name-based.

Exactness: means are ``sum of cents / (count × 100)``, one rounding of an exact fraction, so
equal means compare equal; thresholds compare integer cents. Ranks are descending with gaps.
Groups that can hold a large share of all rows (a grade, a grade and subject, the whole school)
are ranked with :func:`martlake.operators.ranking.global_rank`, and the median is read off value
counts, so no single task ever holds such a group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martlake.operators.dedupe import one_per_key
from martlake.operators.ranking import global_rank

TOTAL = DecimalType(15, 2)
WHOLE = DecimalType(38, 0)


def exam_base(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Present scores (one per score id) with the student's name, gender, class and grade."""
    present = one_per_key(scores.where(F.col("score").isNotNull()), ["score_id"])
    roster = students.select("student_id", "student_name", "gender", "class_id", "class_name",
                             "grade", "enroll_date")
    return present.join(roster, "student_id", "inner")


def cents(score: str = "score") -> Column:
    return (F.col(score) * F.lit(100)).cast("bigint")


def exact_mean(score: str = "score") -> Column:
    """Mean of a 2-decimal column as a double from one exact division."""
    return F.sum(cents(score)).cast("double") / (F.count(score) * F.lit(100)).cast("double")


def _rank_within(df: DataFrame, keys: list[str], metric: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn("rank", F.rank().over(order))


# ---------------------------------------------------------------------------------------------
# Rankings


def class_subject_rank(base: DataFrame) -> DataFrame:
    """Rank students within each class and subject by their score total."""
    totals = base.groupBy("class_id", "subject", "student_id").agg(
        F.first("class_name").alias("class_name"), F.first("student_name").alias("student_name"),
        F.sum("score").cast(TOTAL).alias("total_score"))
    ranked = _rank_within(totals, ["class_id", "subject"], "total_score")
    return ranked.select("class_id", "class_name", "subject", "student_id", "student_name",
                         "total_score", "rank")


def count_rank(base: DataFrame) -> DataFrame:
    """Exams per student, ranked within the grade (a grade can be huge: distributed rank)."""
    counts = base.groupBy("grade", "student_id").agg(
        F.first("student_name").alias("student_name"), F.count(F.lit(1)).alias("exam_count"))
    ranked = global_rank(counts, "exam_count", partition_by=["grade"])
    return ranked.select("grade", "student_id", "student_name", "exam_count", "rank")


def class_avg_rank(base: DataFrame) -> DataFrame:
    """Mean per subject and class; classes ranked within each subject."""
    means = base.groupBy("subject", "class_id").agg(
        F.first("class_name").alias("class_name"), exact_mean().alias("avg_score"))
    ranked = global_rank(means, "avg_score", partition_by=["subject"])
    return ranked.select("subject", "class_id", "class_name", "avg_score", "rank")


def top_decile(base: DataFrame) -> DataFrame:
    """Students whose total ranks within the top ``ceil(n/10)`` of their grade and subject."""
    totals = base.groupBy("grade", "subject", "student_id").agg(
        F.first("student_name").alias("student_name"),
        F.sum("score").cast(TOTAL).alias("total_score"))
    sizes = totals.groupBy("grade", "subject").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(totals, "total_score", partition_by=["grade", "subject"])
    kept = ranked.join(sizes, ["grade", "subject"]).where(
        F.col("rank") <= F.ceil(F.col("_n") / F.lit(10)))
    return kept.select("grade", "subject", "student_id", "student_name", "total_score", "rank")


def top3_per_class(base: DataFrame) -> DataFrame:
    """Students ranked at most 3 by total within their class (ties may give more rows)."""
    totals = base.groupBy("class_id", "student_id").agg(
        F.first("class_name").alias("class_name"), F.first("student_name").alias("student_name"),
        F.sum("score").cast(TOTAL).alias("total_score"))
    ranked = _rank_within(totals, ["class_id"], "total_score").where(F.col("rank") <= 3)
    return ranked.select("class_id", "class_name", "student_id", "student_name", "total_score",
                         "rank")


def score_global_rank(base: DataFrame) -> DataFrame:
    """Totals per class name, subject and student name (namesakes merge), ranked school-wide."""
    totals = base.groupBy("class_name", "subject", "student_name").agg(
        F.sum("score").cast(TOTAL).alias("total_score"))
    return global_rank(totals, "total_score").select(
        "class_name", "subject", "student_name", "total_score", "rank")


def top3_overall(base: DataFrame) -> DataFrame:
    """The first three class-and-name totals school-wide (by total, then names)."""
    totals = base.groupBy("class_name", "student_name").agg(
        F.sum("score").cast(TOTAL).alias("total_score"))
    top = totals.orderBy(F.col("total_score").desc(), "class_name", "student_name").limit(3)
    # Any total above one of the first three is itself among them, so ranking the three is exact.
    return top.select("class_name", "student_name", "total_score",
                      F.rank().over(Window.orderBy(F.col("total_score").desc())).alias("rank"))


def volatility_rank(base: DataFrame) -> DataFrame:
    """Per student: mean and population deviation / mean, ranked within the class."""
    x = cents()
    stats = base.groupBy("student_id").agg(
        F.first("class_id").alias("class_id"), F.first("class_name").alias("class_name"),
        F.first("student_name").alias("student_name"),
        F.count(F.lit(1)).alias("n"), F.sum(x.cast(WHOLE)).alias("s"),
        F.sum((x * x).cast(WHOLE)).alias("ss"))
    n = F.col("n").cast(WHOLE)
    variance_num = (n * F.col("ss") - F.col("s") * F.col("s"))  # n² · 10⁴ · variance
    avg = F.col("s").cast("double") / (F.col("n").cast("double") * F.lit(100.0))
    # volatility = std / avg = sqrt((n·ss − s²) / s²): equal ratios of whole numbers round alike,
    # so students with the same spread tie however many exams they took.
    vol = F.when(F.col("s") != 0, F.sqrt(
        variance_num.cast("double") / (F.col("s") * F.col("s")).cast("double")))
    out = stats.select("class_id", "class_name", "student_id", "student_name",
                       avg.alias("avg_score"), vol.alias("volatility"))
    ranked = _rank_within(out, ["class_id"], "volatility")
    return ranked.select("class_id", "class_name", "student_id", "student_name", "avg_score",
                         "volatility", "rank")


# ---------------------------------------------------------------------------------------------
# Trends and sequences


def _ordered(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("exam_date", "score_id")


def recent_trend(base: DataFrame) -> DataFrame:
    """Each student's last three scores per subject and the rates of change between them."""
    latest_first = Window.partitionBy("student_id", "subject").orderBy(
        F.col("exam_date").desc(), F.col("score_id").desc())
    last3 = base.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= 3)
    picked = last3.groupBy("student_id", "subject").agg(
        F.first("student_name").alias("student_name"),
        F.max(F.when(F.col("_rn") == 1, F.col("score"))).alias("latest_score"),
        F.max(F.when(F.col("_rn") == 2, F.col("score"))).alias("previous_score"),
        F.max(F.when(F.col("_rn") == 3, F.col("score"))).alias("third_score"))

    def rate(new: str, old: str) -> Column:
        return F.when(F.col(old) != 0, ((F.col(new) - F.col(old)) * F.lit(100)).cast("double")
                      / (F.col(old) * F.lit(100)).cast("double"))

    return picked.select("student_id", "student_name", "subject", "latest_score",
                         "previous_score", "third_score",
                         rate("latest_score", "previous_score").alias("change_latest"),
                         rate("previous_score", "third_score").alias("change_previous"))


def running_count(base: DataFrame) -> DataFrame:
    """Per student and exam day: exams that day and exams so far."""
    days = base.groupBy("student_id", "exam_date").agg(
        F.first("student_name").alias("student_name"), F.first("enroll_date").alias("enroll_date"),
        F.count(F.lit(1)).alias("exams_on_date"))
    so_far = Window.partitionBy("student_id").orderBy("exam_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.select("student_id", "student_name", "enroll_date", "exam_date", "exams_on_date",
                       F.sum("exams_on_date").over(so_far).alias("running_count"))


def month_over_month(base: DataFrame) -> DataFrame:
    """Monthly mean per class and subject and its change from the calendar month before."""
    monthly = base.groupBy("class_id", "subject", F.trunc("exam_date", "month").alias("exam_month")
                           ).agg(F.first("class_name").alias("class_name"),
                                 exact_mean().alias("avg_score"))
    prev = monthly.select("class_id", "subject",
                          F.add_months("exam_month", 1).alias("exam_month"),
                          F.col("avg_score").alias("prev_avg_score"))
    joined = monthly.join(prev, ["class_id", "subject", "exam_month"], "left")
    change = F.when(F.col("prev_avg_score") != 0,
                    (F.col("avg_score") - F.col("prev_avg_score")) / F.col("prev_avg_score"))
    return joined.select("class_id", "class_name", "subject", "exam_month", "avg_score",
                         "prev_avg_score", change.alias("mom_change"))


def most_improved(base: DataFrame) -> DataFrame:
    """Per class, the students with the largest gain between their last two exam days."""
    daily = base.groupBy("student_id", "exam_date").agg(
        F.first("class_id").alias("class_id"), F.first("class_name").alias("class_name"),
        F.first("student_name").alias("student_name"),
        F.sum(cents()).alias("_s"), F.count(F.lit(1)).alias("_c"))
    latest_first = Window.partitionBy("student_id").orderBy(F.col("exam_date").desc())
    last2 = daily.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= 2)
    pairs = last2.groupBy("student_id").agg(
        F.first("class_id").alias("class_id"), F.first("class_name").alias("class_name"),
        F.first("student_name").alias("student_name"),
        F.max(F.when(F.col("_rn") == 1, F.col("_s"))).alias("s1"),
        F.max(F.when(F.col("_rn") == 1, F.col("_c"))).alias("c1"),
        F.max(F.when(F.col("_rn") == 2, F.col("_s"))).alias("s2"),
        F.max(F.when(F.col("_rn") == 2, F.col("_c"))).alias("c2"))
    # gain = s1/c1 − s2/c2 as one exact fraction, divided once.
    numerator = (F.col("s1") * F.col("c2") - F.col("s2") * F.col("c1")).cast("double")
    gains = pairs.where(F.col("s2").isNotNull()).select(
        "class_id", "class_name", "student_id", "student_name",
        (numerator / (F.col("c1") * F.col("c2") * F.lit(100)).cast("double")).alias("gain"))
    best = gains.groupBy("class_id").agg(F.max("gain").alias("_best"))
    return gains.join(best, "class_id").where(F.col("gain") == F.col("_best")).drop("_best")


def rising_streaks(base: DataFrame) -> DataFrame:
    """Every run of three consecutive exams with strictly rising scores per student and subject."""
    order = _ordered(["student_id", "subject"])
    seq = base.select("student_id", "student_name", "subject", "score_id", "exam_date", "score",
                      F.lag("score", 1).over(order).alias("_b"),
                      F.lag("score", 2).over(order).alias("_a"))
    rising = seq.where((F.col("_a") < F.col("_b")) & (F.col("_b") < F.col("score")))
    return rising.select(
        "student_id", "student_name", "subject", F.col("score_id").alias("end_score_id"),
        F.col("exam_date").alias("end_date"),
        F.concat_ws(",", F.col("_a").cast("string"), F.col("_b").cast("string"),
                    F.col("score").cast("string")).alias("score_sequence"))


# ---------------------------------------------------------------------------------------------
# Statistics


def gender_share(students: DataFrame, base: DataFrame) -> DataFrame:
    """Per class and gender of the roster: mean score and the gender's share of the class."""
    roster = students.groupBy("class_id", "gender").agg(
        F.first("class_name").alias("class_name"), F.count(F.lit(1)).alias("_k"))
    class_size = roster.groupBy("class_id").agg(F.sum("_k").alias("_size"))
    means = base.groupBy("class_id", "gender").agg(exact_mean().alias("avg_score"))
    joined = (roster.join(class_size, "class_id")
              .join(means, [roster["class_id"] == means["class_id"],
                            roster["gender"].eqNullSafe(means["gender"])], "left")
              .drop(means["class_id"]).drop(means["gender"]))
    return joined.select("class_id", "class_name", "gender", "avg_score",
                         (F.col("_k") / F.col("_size")).alias("share"))


def gender_share_by_name(students: DataFrame, base: DataFrame) -> DataFrame:
    """Per class name and gender of the base: mean, and score rows / all students."""
    everyone = students.agg(F.count(F.lit(1)).alias("_students"))
    groups = base.groupBy("class_name", "gender").agg(exact_mean().alias("avg_score"),
                                                      F.count(F.lit(1)).alias("_rows"))
    return groups.crossJoin(everyone).select(
        "class_name", "gender", "avg_score", (F.col("_rows") / F.col("_students")).alias("row_share"))


def median_by_grade_subject(base: DataFrame) -> DataFrame:
    """Exact median per grade and subject, read off per-value counts.

    Scores take few distinct values, so the counts table is bounded by the score domain; the
    window runs over those counts, never over a group's rows.
    """
    values = base.groupBy("grade", "subject", "score").agg(F.count(F.lit(1)).alias("_k"))
    by_value = Window.partitionBy("grade", "subject").orderBy("score")
    cum = values.select("grade", "subject", "score",
                        F.sum("_k").over(by_value.rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)).alias("_upto"),
                        F.sum("_k").over(Window.partitionBy("grade", "subject")).alias("_n"))
    low_pos = F.floor((F.col("_n") + 1) / 2)
    high_pos = F.floor(F.col("_n") / 2) + 1
    picked = cum.groupBy("grade", "subject").agg(
        F.min(F.when(F.col("_upto") >= low_pos, F.col("score"))).alias("_low"),
        F.min(F.when(F.col("_upto") >= high_pos, F.col("score"))).alias("_high"))
    return picked.select("grade", "subject",
                         (((F.col("_low") + F.col("_high")) * F.lit(100)).cast("double")
                          / F.lit(200.0)).alias("median_score"))


def gap_to_class_avg(base: DataFrame) -> DataFrame:
    """Every score with its class-and-subject mean and the gap to it."""
    means = base.groupBy("class_id", "subject").agg(F.sum(cents()).alias("_s"),
                                                    F.count(F.lit(1)).alias("_c"))
    joined = base.join(means, ["class_id", "subject"])
    class_avg = F.col("_s").cast("double") / (F.col("_c") * F.lit(100)).cast("double")
    # gap = (score·c − s) / c, one exact fraction divided once.
    gap = ((cents() * F.col("_c") - F.col("_s")).cast("double")
           / (F.col("_c") * F.lit(100)).cast("double"))
    return joined.select("class_id", "class_name", "student_id", "student_name", "subject",
                         "score_id", "exam_date", "score", class_avg.alias("class_avg"),
                         gap.alias("gap"))


# Score bands of a student's mean: (name, lower edge inclusive) in ascending order.
SCORE_BANDS = [("0-60", 0), ("60-80", 60), ("80-100", 80)]


def score_bands(base: DataFrame) -> DataFrame:
    """Share of each class's students whose mean falls in each band (all bands, zeros kept)."""
    per_student = base.groupBy("student_id").agg(
        F.first("class_id").alias("class_id"), F.first("class_name").alias("class_name"),
        F.sum(cents()).alias("_s"), F.count(F.lit(1)).alias("_c"))
    band = F.lit(SCORE_BANDS[0][0])
    for name, low in SCORE_BANDS[1:]:
        band = F.when(F.col("_s") >= F.col("_c") * F.lit(low * 100), F.lit(name)).otherwise(band)
    banded = per_student.withColumn("score_band", band)
    classes = banded.groupBy("class_id").agg(F.first("class_name").alias("class_name"),
                                             F.count(F.lit(1)).alias("_students"))
    names = base.sparkSession.createDataFrame([(b[0],) for b in SCORE_BANDS], "score_band string")
    counts = banded.groupBy("class_id", "score_band").agg(F.count(F.lit(1)).alias("_k"))
    grid = classes.crossJoin(names).join(counts, ["class_id", "score_band"], "left")
    count = F.coalesce("_k", F.lit(0).cast("bigint"))
    return grid.select("class_id", "class_name", "score_band", count.alias("student_count"),
                       (count / F.col("_students")).alias("share"))


def monthly_top(base: DataFrame) -> DataFrame:
    """Top score per grade, exam month and subject, with every student holding it."""
    rows = base.withColumn("exam_month", F.trunc("exam_date", "month"))
    keys = ["grade", "exam_month", "subject"]
    best = rows.groupBy(*keys).agg(F.max("score").alias("max_score"))
    holders = rows.join(best, keys).where(F.col("score") == F.col("max_score"))
    return holders.groupBy(*keys, "student_id").agg(
        F.first("max_score").alias("max_score"), F.first("student_name").alias("student_name")
    ).select("grade", "exam_month", "subject", "max_score", "student_id", "student_name")


def deviation(base: DataFrame) -> DataFrame:
    """Each score's standard score within its grade and subject (population deviation)."""
    x = cents()
    stats = base.groupBy("grade", "subject").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x.cast(WHOLE)).alias("_s"),
        F.sum((x * x).cast(WHOLE)).alias("_ss"))
    joined = base.join(stats, ["grade", "subject"])
    n = F.col("_n").cast(WHOLE)
    spread = n * F.col("_ss") - F.col("_s") * F.col("_s")  # n² · 10⁴ · variance, exact
    std = F.sqrt(spread.cast("double")) / (F.col("_n").cast("double") * F.lit(100.0))
    # z = (x·n − s) / sqrt(n·ss − s²), exact numerator and radicand.
    z = F.when(spread != 0, (x.cast(WHOLE) * n - F.col("_s")).cast("double")
               / F.sqrt(spread.cast("double")))
    return joined.select("grade", "subject", "student_id", "student_name", "score_id", "score",
                         std.alias("grade_std"), z.alias("z_score"))


# ---------------------------------------------------------------------------------------------
# Teacher views: ``teaching`` lists (teacher_id, teacher_name, class_id, subject, hire_year).


def teacher_base(base: DataFrame, teaching: DataFrame) -> DataFrame:
    """Scores of each teacher's own classes in the teacher's subject."""
    return base.join(teaching, ["class_id", "subject"], "inner")


def teaching_assignments(teachers: DataFrame, class_teachers: DataFrame,
                         students: DataFrame) -> DataFrame:
    """One row per distinct teacher and class, with the teacher's subject and the class's name.

    Assignments of unknown teachers are dropped. A class takes its least name and grade among its
    students, or none if it has no students.
    """
    people = teachers.select(F.col("id").alias("teacher_id"), "teacher_name", "subject",
                             "hire_year")
    classes = students.groupBy("class_id").agg(F.min("class_name").alias("class_name"),
                                               F.min("grade").alias("grade"))
    return class_teachers.select("teacher_id", "class_id").distinct() \
        .join(people, "teacher_id").join(classes, "class_id", "left").select(
        "teacher_id", "teacher_name", "subject", "hire_year", "class_id", "class_name", "grade")


def teacher_avg_rank(base: DataFrame, teaching: DataFrame) -> DataFrame:
    """Mean score per teacher and subject over their own classes, ranked within subject."""
    means = teacher_base(base, teaching).groupBy("teacher_id", "subject").agg(
        F.first("teacher_name").alias("teacher_name"), exact_mean().alias("avg_score"))
    ranked = global_rank(means, "avg_score", partition_by=["subject"])
    return ranked.select("teacher_id", "teacher_name", "subject", "avg_score", "rank")


def pass_rate_rank(base: DataFrame, teaching: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Share of scores of at least ``pass_mark`` per teacher and subject, ranked within subject."""
    rates = teacher_base(base, teaching).groupBy("teacher_id", "subject").agg(
        F.first("teacher_name").alias("teacher_name"),
        (F.count_if(F.col("score") >= F.lit(pass_mark)) / F.count(F.lit(1))).alias("pass_rate"))
    ranked = global_rank(rates, "pass_rate", partition_by=["subject"])
    return ranked.select("teacher_id", "teacher_name", "subject", "pass_rate", "rank")


def teacher_tenure(base: DataFrame, teaching: DataFrame, day: _dt.date) -> DataFrame:
    """Class mean scores grouped by the teacher's years of service as of ``day``."""
    rows = teacher_base(base, teaching).withColumn(
        "years_of_service", (F.lit(day.year) - F.col("hire_year")).cast("int"))
    return rows.groupBy("years_of_service", "class_id").agg(
        F.first("class_name").alias("class_name"), exact_mean().alias("avg_score"),
        F.count_distinct("teacher_id").alias("teacher_count"))
