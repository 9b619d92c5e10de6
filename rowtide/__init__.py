"""Change-data-capture routing and dimension sync on Spark.

Each package depends only on those listed before it: ``runtime`` (session and scratch space),
``functions`` (column expressions), ``operators`` (DataFrame transformations), ``sources`` (topics
and stored tables), ``jobs`` and ``streaming`` (batch and streaming jobs), ``plans`` (predefined
pipelines over a directory of shop tables) and ``cli``.
"""

__version__ = "0.1.0"
