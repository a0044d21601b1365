"""Reusable DataFrame operators."""

from martlake.operators.dedupe import latest_per_key, one_per_key
from martlake.operators.ranking import global_rank
from martlake.operators.rolling import HORIZONS, range_sums, with_horizons

__all__ = ["HORIZONS", "global_rank", "latest_per_key", "one_per_key", "range_sums",
           "with_horizons"]
