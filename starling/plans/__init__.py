"""The jobs, each a lazy DataFrame plan over the raw marketplace tables.

``silver``       cleaning of the nine raw extracts into eight silver tables
``gold``         dimensions, order metrics, the sales fact and key checks
``conformed``    merged order state and sales lines shared by the reports
``analytics``    revenue, delivery, seller, buyer and cohort reports
``geo``          centroids, outliers, city names, distances, nearest sellers
``quality``      orphans, reconciliation, duplicates, profiles, rule checks
``history``      calendar spine and the type-2 address history
``approximate``  sketches and reproducible stratified sampling
``baskets``      co-purchase pairs and product bundles (connected components)
``review_text``  review word frequencies
``learning``     review-risk classifier, delivery-time regression, segments
``jobs``         ingestion, silver and gold builds, full refresh, publishing

Each module exposes ``<name>_query(spark, tables_dir)`` functions that read
the raw tables from a folder and return the report.
"""
