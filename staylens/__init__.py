"""staylens: point-in-time hotel demand panels and per-hotel count-model evaluation on Spark.

Every operator takes and returns Spark DataFrames and handles all hotels in one plan.
"""

__version__ = "0.1.0"
