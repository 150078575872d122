"""starling: a PySpark batch and streaming engine for a marketplace star schema.

Raw marketplace extracts (orders, items, payments, reviews, customers,
sellers, products, geolocation and a category lookup) are ingested from CSV,
cleaned into silver tables, modelled into four dimensions and an item-level
sales fact, checked for key violations and published to Parquet or JDBC.
Analytic, data-quality, geographic, streaming and machine-learning jobs run
over the same tables.

Every transform is a lazy ``DataFrame -> DataFrame`` function; nothing is
collected to the driver except bounded metadata (file listings, a handful of
centroids, per-table counts).
"""

__version__ = "0.1.0"
