"""The jobs: warehouse layers, product monitor, exam analytics and web ingestion."""
