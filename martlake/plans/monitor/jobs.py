"""Product monitor jobs over a folder of raw extracts, for extract day X."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from martlake.plans.codes import DEFAULT_DAY
from martlake.plans.monitor import hourly
from martlake.session import cut_lineage, scratch_path
from martlake.sinks.files import overwrite_partition
from martlake.sources.extracts import as_date, read_extract


class MonitorInputs:
    """The three activity inputs of one extract day, read once and shared by every output."""

    def __init__(self, spark: SparkSession, source_dir: str, day: _dt.date | None):
        self.day = day
        self.favors = hourly.favor_log(read_extract(spark, source_dir, "favor_info", day, day), day)
        self.carts = hourly.cart_log(read_extract(spark, source_dir, "cart_info", day, day), day)
        self.paid = hourly.paid_detail(read_extract(spark, source_dir, "order_detail", day, day),
                                       read_extract(spark, source_dir, "order_info"), day)
        self.skus = read_extract(spark, source_dir, "sku_info")

    def views(self) -> DataFrame:
        return hourly.implied_views(self.favors, self.carts, self.paid)

    def product_hour(self) -> DataFrame:
        return hourly.product_hour(self.favors, self.carts, self.paid)

    def view_hour(self) -> DataFrame:
        return hourly.view_hour(self.views())

    def conversion(self) -> DataFrame:
        return hourly.conversion(self.product_hour(), self.view_hour(), self.skus)

    def price_band(self) -> DataFrame:
        return hourly.price_band(self.conversion(), self.skus)


def monitor_favor_log(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Active favourites of extract day ``day``."""
    return MonitorInputs(spark, source_dir, as_date(day)).favors


def monitor_cart_log(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Cart additions of extract day ``day``."""
    return MonitorInputs(spark, source_dir, as_date(day)).carts


def monitor_paid_detail(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Lines of extract day ``day`` whose order is counted as paid."""
    return MonitorInputs(spark, source_dir, as_date(day)).paid


def monitor_implied_views(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Implied product views of extract day ``day``."""
    return MonitorInputs(spark, source_dir, as_date(day)).views()


def monitor_product_hour(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Per SKU and hour: distinct users and units for favourites, carts, payments."""
    return MonitorInputs(spark, source_dir, as_date(day)).product_hour()


def monitor_view_hour(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Per SKU and hour: distinct viewers and implied views."""
    return MonitorInputs(spark, source_dir, as_date(day)).view_hour()


def monitor_conversion(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Hourly SKU activity with views and pay rate."""
    return MonitorInputs(spark, source_dir, as_date(day)).conversion()


def monitor_price_band(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Units, amount, SKUs and amount share per catalogue price band."""
    return MonitorInputs(spark, source_dir, as_date(day)).price_band()


def monitor_order_interval(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Histograms of SKU-hour rows by units and by amount paid."""
    return hourly.order_interval(MonitorInputs(spark, source_dir, as_date(day)).conversion())


def monitor_headline(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """The day's best pay rate, visitors, units and amount."""
    day = as_date(day)
    inputs = MonitorInputs(spark, source_dir, day)
    return hourly.headline(inputs.conversion(), inputs.views(), day)


def monitor_conversion_by_category(spark: SparkSession, source_dir: str,
                                   day=DEFAULT_DAY) -> DataFrame:
    """Hourly conversion per leaf category and brand."""
    inputs = MonitorInputs(spark, source_dir, as_date(day))
    return hourly.conversion_by_category(inputs.favors, inputs.carts, inputs.paid, inputs.views(),
                                         inputs.skus)


def monitor_alerts(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Low-conversion SKU-hours and a falling top price band."""
    day = as_date(day)
    today = MonitorInputs(spark, source_dir, day)
    yesterday = MonitorInputs(spark, source_dir, day - _dt.timedelta(days=1))
    return hourly.alerts(today.conversion(), today.price_band(), yesterday.price_band(), day)


MONITOR_OUTPUTS = ("conversion", "view_hour", "price_band", "order_interval", "headline",
                   "conversion_by_category", "alerts")


def product_monitor_daily(spark: SparkSession, source_dir: str, output_dir: str,
                          day=DEFAULT_DAY) -> dict[str, str]:
    """Run the whole monitor for extract day X and store each output's ``ds=X`` partition.

    The SKU-hour conversion table is computed once, stored, and every later output reads the
    stored copy, so the day's inputs are scanned and shuffled once. Returns output → folder.
    """
    day = as_date(day)
    inputs = MonitorInputs(spark, source_dir, day)
    # The paid lines join one day's lines with every open order of any extract; three outputs
    # read them, so store the (one-day) result once instead of scanning the orders three times.
    inputs.paid = cut_lineage(inputs.paid)
    base = output_dir.rstrip("/")
    written = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        written[name] = overwrite_partition(df, f"{base}/{name}", "ds", day)
        return spark.read.orc(written[name])

    views = store("implied_views", inputs.views())
    conv = store("conversion", hourly.conversion(
        inputs.product_hour(), hourly.view_hour(views), inputs.skus))
    bands = store("price_band", hourly.price_band(conv, inputs.skus))
    store("order_interval", hourly.order_interval(conv))
    store("headline", hourly.headline(conv, views, day).drop("ds"))
    store("conversion_by_category", hourly.conversion_by_category(
        inputs.favors, inputs.carts, inputs.paid, views, inputs.skus))
    yesterday = MonitorInputs(spark, source_dir, day - _dt.timedelta(days=1))
    store("alerts", hourly.alerts(conv, bands, yesterday.price_band(), day).drop("ds"))
    return written


def product_monitor_report(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           day=DEFAULT_DAY) -> DataFrame:
    """Run :func:`product_monitor_daily` and return the stored headline row.

    Without ``output_dir`` the outputs go to a fresh folder under the shared checkpoint root.
    """
    written = product_monitor_daily(spark, source_dir,
                                    output_dir or scratch_path(spark, "product_monitor"), day)
    return spark.read.orc(written["headline"]).selectExpr(
        f"DATE'{as_date(day).isoformat()}' AS ds", "*")
