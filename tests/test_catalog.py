"""The catalog holds every table of the warehouse, each with exactly the rows of its own job."""

import os
import tempfile
from collections import Counter

from martlake.plans.codes import DEFAULT_DAY
from martlake.plans.warehouse import catalog, jobs
from martlake.plans.warehouse.catalog import warehouse_catalog


def test_registered_tables_hold_the_rows_of_their_jobs(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    store = tempfile.mkdtemp(prefix="run-catalog-")
    listed = {r.table_name: r for r in warehouse_catalog(spark, source, warehouse_dir=store).collect()}
    assert len(listed) == 39 == spark.sql("SHOW TABLES IN shop").count()
    for name, row in listed.items():
        rows = getattr(jobs, name)(spark, source)
        stored = spark.table(f"shop.{name}").select(*rows.columns)
        assert stored.dtypes == rows.dtypes, name
        assert stored.count() == row.row_count == rows.count(), name
        if row.layer in ("dwd", "ads"):
            assert Counter(map(str, stored.collect())) == Counter(map(str, rows.collect())), name


def test_paid_lines_come_from_the_stored_order_lines(spark, sf0001):
    def stored(name):
        return getattr(jobs, name)(spark, sf0001).where("sku_num > 1")

    tables = catalog._dimensions_and_facts(spark, sf0001, DEFAULT_DAY, stored)
    paid = {name: rows for _, name, rows in tables}["payment_detail_fact"]
    expected = jobs.payment_detail_fact(spark, sf0001).where("sku_num > 1")
    assert paid.count() > 0 and Counter(paid.collect()) == Counter(expected.collect())
