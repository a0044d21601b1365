"""Declared-schema readers for the raw extracts and other inputs."""

from martlake.sources.extracts import (
    as_date, filter_days, read_behavior_log_json, read_extract, read_jdbc, read_tsv,
)

__all__ = ["as_date", "filter_days", "read_behavior_log_json", "read_extract", "read_jdbc", "read_tsv"]
