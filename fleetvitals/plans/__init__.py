"""Predefined queries over a directory of landed feeds.

Every query is a function of ``(spark, data_dir)`` that composes sources, operators and jobs. Where the result can
be expressed in SQL, a ``*_SQL`` constant next to the function holds a DuckDB reference query over views of the
feeds. The reference SQL favours readability over performance, and the tests compare the two results.
"""
