"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, a bounded-memory way
of running it on Spark, and the job that applies it to a folder of tables
(``f(spark, data_dir)``).  Nothing outside this package imports it.
"""
