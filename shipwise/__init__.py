"""Marketplace order and delivery analytics on Spark.

The package turns raw marketplace exports (orders, order lines, payments,
reviews, customers, sellers, products, category names and scoring requests)
into operations reports, an order-level feature table, a principal-component
study of what drives late delivery, and a delivery-time regression network
that is trained, evaluated and served in batch or as a stream.

Layout:

* ``sources``   declared schemas, typed reads, the typed-table loader.
* ``functions`` column expressions and distributed statistics helpers.
* ``operators`` DataFrame-to-DataFrame building blocks (facts, reports,
  features, preprocessing, PCA, the network, request validation and scoring).
* ``plans``     whole jobs with a ``(spark, tables_dir)`` signature.
* ``streaming`` Structured Streaming jobs over the request and order feeds.
"""

__version__ = "0.1.0"
