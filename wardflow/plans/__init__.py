"""Jobs and queries over a folder of source tables.

``layers`` composes the lazy plans from raw events to every gold table;
the other modules expose one function per question or job, each taking
``(spark, tables_dir)`` and returning a DataFrame.
"""
