"""encore: building and evaluating track recommendations from play logs on Spark.

Operators are functions from DataFrames to DataFrames (``encore.operators``);
jobs over a dataset folder live in ``encore.plans`` and streaming jobs in
``encore.streaming``.
"""

__version__ = "0.1.0"
