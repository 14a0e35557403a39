"""Job definitions: functions of ``(spark, data_dir)`` that read input tables and compose operators.

``data_dir`` contains the tables defined in ``offblock.schemas`` as ``<table>.parquet``. Jobs that
write output accept a ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
