"""Predefined queries over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that persists tables
or streaming state also takes an output ``folder``, and a later run on that folder resumes from the
saved state. By default it uses a scratch folder that lasts as long as the Spark application.
"""
