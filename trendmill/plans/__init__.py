"""Composed jobs and their reports; each report function takes ``(spark, data_dir)``.

* ``cleaning``    -- raw export to the cleaned feature table.
* ``training``    -- feature table to the trend forest and its hold-out metrics.
* ``evaluation``  -- metrics of stored scoring runs.
* ``exploration`` -- chart data of the feature table.
"""
