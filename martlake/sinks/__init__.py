"""Writers for warehouse layers, reports and relational exports."""

from martlake.sinks.files import (
    append_report, overwrite_dynamic, overwrite_partition, register_table, write_orc, write_tsv,
)

__all__ = ["append_report", "overwrite_dynamic", "overwrite_partition", "register_table",
           "write_orc", "write_tsv"]
