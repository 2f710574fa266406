"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The jobs read the stored tables (``readings``, ``zones``, ``exports``,
``task_runs``) and compose the operators. Jobs that store results write under
a fresh folder in the session's shared checkpoint folder and return what they
wrote, read back.
"""
