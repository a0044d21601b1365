"""Report history and the relational export."""

import datetime as dt
from decimal import Decimal

from martlake.sinks.files import append_report


def test_report_history_keeps_changed_reruns_and_drops_exact_ones(spark):
    day = dt.date(2025, 10, 16)
    schema = "dt date, recent_days int, uv_count long"
    history = spark.createDataFrame([(day, 1, 10), (day, 7, 40)], schema)
    same = spark.createDataFrame([(day, 1, 10)], schema)
    changed = spark.createDataFrame([(day, 1, 11)], schema)
    assert append_report(history, same).count() == 2
    assert sorted(r.uv_count for r in append_report(history, changed).collect()) == [10, 11, 40]
