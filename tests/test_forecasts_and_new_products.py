"""Laws of the demand forecast and of assigning new products to saved segments."""

import os

from pyspark.sql import functions as F
from marketlens.plans import jobs as J


def test_new_products_get_the_nearest_saved_segment(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = J.assign_new_products(spark, root).collect()
    first_sold = J.order_fact(spark, root).groupBy("product_id").agg(F.min("order_purchase_timestamp").alias("t"))
    new = {r.product_id for r in first_sold.where("t >= timestamp_ntz'2018-07-01 00:00:00'").collect()}
    assert rows and len(rows) == len({r.product_id for r in rows}) and {r.product_id for r in rows} <= new
    centres = {r.cluster: (r.cluster_label, r.centre) for r in rows}

    def distance(row, centre):
        return sum((x - c) ** 2 for x, c in zip(row.features, centre))

    for row in rows:
        assert centres[row.cluster] == (row.cluster_label, row.centre)
        assert all(distance(row, row.centre) <= distance(row, centre) + 1e-9 for _, centre in centres.values())
