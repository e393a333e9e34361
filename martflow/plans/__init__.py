"""Jobs over a warehouse input folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the raw tables as ``<name>.parquet``.  Report parameters
(reporting span, as-of date, keyword, page) default to the values in
:mod:`martflow.plans.settings` and can be overridden by keyword.
"""
