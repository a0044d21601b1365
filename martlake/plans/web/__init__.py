"""Web ingestion: stored listing and notice pages to products, prices, run logs and links."""
