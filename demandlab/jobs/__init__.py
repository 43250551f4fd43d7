"""Jobs: functions of ``(spark, data_dir)`` that read the input tables and run one operator.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
