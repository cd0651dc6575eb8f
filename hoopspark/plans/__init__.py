"""Query jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the seven feed tables, each as ``name.parquet`` or a
folder ``name``.  Jobs only compose operators; all work is lazy until the
caller runs an action.
"""
