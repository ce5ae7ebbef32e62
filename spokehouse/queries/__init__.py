"""Every job exposed as a function of ``(spark, data_dir)``, where ``data_dir`` holds the raw Parquet tables.

These convenience wrappers use the default rules and write their tables and files to the
application's scratch folder. To keep the output, call the job in
:mod:`spokehouse.plans` with your own location.

``sql/`` contains a reference SQL definition for each query that has a single correct result.
"""
