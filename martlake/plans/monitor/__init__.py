"""Daily product monitor: hourly SKU activity, implied views, conversion and price bands."""
