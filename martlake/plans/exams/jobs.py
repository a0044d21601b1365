"""Exam analytics jobs over a folder holding the ``students`` and ``scores`` extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.plans.codes import DEFAULT_DAY
from martlake.plans.exams import analytics as ex
from martlake.plans.exams import written
from martlake.sources.extracts import as_date, extract_path, read_extract, read_lookup


def _base(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.exam_base(read_extract(spark, source_dir, "students"),
                        read_extract(spark, source_dir, "scores"))


def exam_class_subject_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students ranked within class and subject by score total."""
    return ex.class_subject_rank(_base(spark, source_dir))


def exam_count_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exam counts per student, ranked within the grade."""
    return ex.count_rank(_base(spark, source_dir))


def exam_class_avg_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class means per subject, ranked within the subject."""
    return ex.class_avg_rank(_base(spark, source_dir))


def exam_recent_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's last three scores per subject and their rates of change."""
    return ex.recent_trend(_base(spark, source_dir))


def exam_gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class and gender: mean score and share of the roster."""
    return ex.gender_share(read_extract(spark, source_dir, "students"), _base(spark, source_dir))


def exam_gender_share_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class name and gender: mean and score rows over all students."""
    return ex.gender_share_by_name(read_extract(spark, source_dir, "students"),
                                   _base(spark, source_dir))


def exam_top_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students in the top tenth of their grade and subject."""
    return ex.top_decile(_base(spark, source_dir))


def exam_running_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student and exam day: exams that day and so far."""
    return ex.running_count(_base(spark, source_dir))


def exam_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly class means per subject and the change from the month before."""
    return ex.month_over_month(_base(spark, source_dir))


def exam_most_improved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class, the students with the largest gain between their last two days."""
    return ex.most_improved(_base(spark, source_dir))


def exam_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median score per grade and subject."""
    return ex.median_by_grade_subject(_base(spark, source_dir))


def exam_gap_to_class_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every score with its class-and-subject mean and the gap."""
    return ex.gap_to_class_avg(_base(spark, source_dir))


def exam_rising_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of three strictly rising scores per student and subject."""
    return ex.rising_streaks(_base(spark, source_dir))


def exam_score_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each class's students per band of their mean score."""
    return ex.score_bands(_base(spark, source_dir))


def exam_monthly_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top score per grade, month and subject, with its holders."""
    return ex.monthly_top(_base(spark, source_dir))


def exam_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best students of each class by total score."""
    return ex.top3_per_class(_base(spark, source_dir))


def exam_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each score's standard score within grade and subject."""
    return ex.deviation(_base(spark, source_dir))


def exam_volatility_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's deviation over mean, ranked within the class."""
    return ex.volatility_rank(_base(spark, source_dir))


def exam_score_global_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name-grouped totals per class and subject, ranked school-wide."""
    return ex.score_global_rank(_base(spark, source_dir))


def exam_top3_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best class-and-name totals school-wide."""
    return ex.top3_overall(_base(spark, source_dir))


def teaching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who teaches which class and subject: one row per known teacher and class."""
    return ex.teaching_assignments(
        read_lookup(spark, source_dir, "teachers"),
        spark.read.parquet(extract_path(source_dir, "class_teachers")),
        read_extract(spark, source_dir, "students"))


def _taught(spark: SparkSession, source_dir: str, assignments: DataFrame | None) -> DataFrame:
    rows = teaching(spark, source_dir) if assignments is None else assignments
    return rows.select("teacher_id", "teacher_name", "class_id", "subject", "hire_year")


def exam_teacher_avg_rank(spark: SparkSession, source_dir: str,
                          assignments: DataFrame | None = None) -> DataFrame:
    """Mean score per teacher and subject over their classes, ranked in subject."""
    return ex.teacher_avg_rank(_base(spark, source_dir), _taught(spark, source_dir, assignments))


def exam_pass_rate_rank(spark: SparkSession, source_dir: str,
                        assignments: DataFrame | None = None) -> DataFrame:
    """Pass share per teacher and subject, ranked within subject."""
    return ex.pass_rate_rank(_base(spark, source_dir), _taught(spark, source_dir, assignments))


def exam_teacher_tenure(spark: SparkSession, source_dir: str,
                        assignments: DataFrame | None = None,
                        day=DEFAULT_DAY) -> DataFrame:
    """Class means grouped by the teacher's years of service."""
    return ex.teacher_tenure(_base(spark, source_dir),
                             _taught(spark, source_dir, assignments), as_date(day))


# ---------------------------------------------------------------------------------------------
# As the original queries compute them


def exam_count_rank_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.count_rank`)."""
    return written.count_rank(_base(spark, source_dir))


def exam_class_avg_rank_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.class_avg_rank`)."""
    return written.class_avg_rank(_base(spark, source_dir))


def exam_recent_trend_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.student_names`)."""
    return written.student_names(_base(spark, source_dir))


def exam_top_decile_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.totals_by_gender`)."""
    return written.totals_by_gender(_base(spark, source_dir))


def exam_running_count_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.exams_per_day`)."""
    return written.exams_per_day(_base(spark, source_dir))


def exam_gap_to_class_avg_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.mean_per_class_student_subject`)."""
    return written.mean_per_class_student_subject(_base(spark, source_dir))


def exam_monthly_top_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.best_by_enrolment`)."""
    return written.best_by_enrolment(_base(spark, source_dir))


def exam_deviation_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.deviation_over_mean`)."""
    return written.deviation_over_mean(_base(spark, source_dir))


def exam_volatility_rank_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the original query computes it (:func:`written.volatility_rank`)."""
    return written.volatility_rank(_base(spark, source_dir))


def exam_teacher_avg_rank_as_written(spark: SparkSession, source_dir: str,
                                     assignments: DataFrame | None = None) -> DataFrame:
    """As the original query computes it (:func:`written.teacher_avg_rank`)."""
    return written.teacher_avg_rank(_base(spark, source_dir),
                                    _taught(spark, source_dir, assignments))


def exam_pass_rate_rank_as_written(spark: SparkSession, source_dir: str,
                                   assignments: DataFrame | None = None) -> DataFrame:
    """As the original query computes it (:func:`written.pass_total_rank`)."""
    return written.pass_total_rank(_base(spark, source_dir),
                                   _taught(spark, source_dir, assignments))
