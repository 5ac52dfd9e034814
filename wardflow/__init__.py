"""wardflow: hospital patient-flow and bed-occupancy analytics on Spark.

Admit / transfer / discharge (ADT) events flow through a bronze layer (raw,
stamped), a silver layer (validated, standardized, deduplicated) and gold
tables (hourly and current occupancy, baselines, admission anomalies, capacity
breaches). Every operator is a function from DataFrames to a DataFrame, so the
same code serves batch jobs, streams and ad-hoc questions.
"""

from wardflow.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
