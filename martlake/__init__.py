"""martlake: an e-commerce warehouse and analytics library built on Spark DataFrames.

Layers:

- ``sources``   declared-schema readers for raw daily extracts, text, JDBC and streams
- ``sinks``     partition-aware ORC / text writers, report history, catalog registration
- ``functions`` Column expressions (local time, exact ratios, masking, price parsing)
- ``operators`` reusable DataFrame operators (dedupe, latest version, rolling sums,
                distributed global rank, HTML extraction)
- ``plans``     the jobs themselves: warehouse layers, product monitor, exam analytics,
                web ingestion
- ``streaming`` the streaming hourly SKU activity job
"""

__all__ = ["session"]
