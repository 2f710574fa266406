"""Operators that prepare a text corpus for language-model training.

Each module holds one operator working on DataFrames; ``queries`` applies them
to the stored ``documents`` and ``pages`` tables. Python functions run inside
Spark tasks, so the package has to be importable on the executors
(``--py-files`` on a cluster).
"""
