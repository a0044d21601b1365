"""The exam questions as their original queries compute them.

The original statements group by names (namesakes in a class merge), rank over the whole
result instead of within groups, and credit a teacher with every score of their subject once
per class they teach. These functions reproduce those results so existing reports can be
rebuilt unchanged; :mod:`martlake.plans.exams.analytics` holds the intended readings.
Whole-result ranks use the distributed rank, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.ranking import global_rank
from martlake.plans.exams.analytics import TOTAL, cents, exact_mean


def count_rank(base: DataFrame) -> DataFrame:
    """Exam count per grade and student name, ranked school-wide by the score total."""
    groups = base.groupBy("grade", "student_name").agg(
        F.count(F.lit(1)).alias("exam_count"), F.sum("score").cast(TOTAL).alias("total_score"))
    return global_rank(groups, "total_score").select(
        "grade", "student_name", "exam_count", "total_score", "rank")


def class_avg_rank(base: DataFrame) -> DataFrame:
    """Mean per subject and class name, ranked school-wide."""
    groups = base.groupBy("subject", "class_name").agg(exact_mean().alias("avg_score"))
    return global_rank(groups, "avg_score").select("subject", "class_name", "avg_score", "rank")


def student_names(base: DataFrame) -> DataFrame:
    """The distinct names of students with a present score."""
    return base.select("student_name").distinct()


def totals_by_gender(base: DataFrame) -> DataFrame:
    """Score total per gender, subject and student name, without a cut."""
    return base.groupBy("gender", "subject", "student_name").agg(
        F.sum("score").cast(TOTAL).alias("total_score"))


def exams_per_day(base: DataFrame) -> DataFrame:
    """Scores per student name and exam day."""
    return base.groupBy("student_name", "exam_date").agg(F.count(F.lit(1)).alias("exam_count"))


def mean_per_class_student_subject(base: DataFrame) -> DataFrame:
    """Mean per class name, student name and subject."""
    return base.groupBy("class_name", "student_name", "subject").agg(
        exact_mean().alias("avg_score"))


def best_by_enrolment(base: DataFrame) -> DataFrame:
    """Best score per grade, enrolment date, subject and student name."""
    return base.groupBy("grade", "enroll_date", "subject", "student_name").agg(
        F.max("score").alias("max_score"))


def _spread() -> list:
    x = cents()
    return [F.count(F.lit(1)).alias("_n"), F.sum(x.cast("decimal(38,0)")).alias("_s"),
            F.sum((x * x).cast("decimal(38,0)")).alias("_ss")]


def _relative_spread():
    # population deviation / mean = sqrt((n·ss − s²) / s²), with exact sums of cents
    n = F.col("_n").cast("decimal(38,0)")
    radicand = (n * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    return F.when(F.col("_s") != 0, F.sqrt(radicand / (F.col("_s") * F.col("_s")).cast("double")))


def deviation_over_mean(base: DataFrame) -> DataFrame:
    """Population deviation divided by the mean, per grade and student name."""
    groups = base.groupBy("grade", "student_name").agg(*_spread())
    return groups.select("grade", "student_name", _relative_spread().alias("relative_std"))


def volatility_rank(base: DataFrame) -> DataFrame:
    """Mean and deviation / mean per class name and student name, ranked school-wide."""
    groups = base.groupBy("class_name", "student_name").agg(
        exact_mean().alias("avg_score"), *_spread())
    vol = groups.select("class_name", "student_name", "avg_score",
                        _relative_spread().alias("volatility"))
    return global_rank(vol, "volatility").select("class_name", "student_name", "avg_score",
                                                 "volatility", "rank")


# Teacher views: every score of the teacher's subject, once per class the teacher teaches. Scores
# are summed per subject first, so teachers meet six rows of totals and never single scores.


def _classes_taught(teaching: DataFrame) -> DataFrame:
    return teaching.groupBy("teacher_name", "subject").agg(F.count(F.lit(1)).alias("classes"))


def teacher_avg_rank(base: DataFrame, teaching: DataFrame) -> DataFrame:
    """Mean per teacher name and subject over the subject-wide base, ranked school-wide.

    Each score counts once per class taught, which leaves the subject's mean as it is.
    """
    means = base.groupBy("subject").agg(exact_mean().alias("avg_score"))
    groups = _classes_taught(teaching).join(means, "subject")
    return global_rank(groups, "avg_score").select("teacher_name", "subject", "avg_score", "rank")


def pass_total_rank(base: DataFrame, teaching: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Sum of passing scores per teacher name and subject, ranked school-wide."""
    totals = base.where(F.col("score") >= F.lit(pass_mark)).groupBy("subject").agg(
        F.sum("score").alias("_total"))
    groups = _classes_taught(teaching).join(totals, "subject").select(
        "teacher_name", "subject",
        (F.col("_total") * F.col("classes")).cast("decimal(25,2)").alias("pass_score_total"))
    return global_rank(groups, "pass_score_total").select(
        "teacher_name", "subject", "pass_score_total", "rank")
