"""kirana: retail data work on Spark.

Two families of jobs, both written as DataFrame transformations so that
Catalyst plans them and they run unchanged from a laptop to a cluster:

* the order store (buyers, products, order headers, order lines): sales
  reports, integrity audits, validated loads and all-or-nothing order
  batches that lower stock;
* scraped product listings: header-driven CSV loading of export folders,
  profiling, imputation, de-duplication, price cleaning and export.

Sub-packages:

``functions``  column expressions (money, text-to-number, hashing)
``sources``    table readers, delimited-text loading, CSV export, layouts
``operators``  DataFrame -> DataFrame building blocks
``plans``      whole jobs that take ``(spark, data_dir)``
``streaming``  Structured Streaming versions of the loading jobs

Functions of this package that run in tasks travel to the executors with
their code, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
