"""paxflow: cleaning, profiling and modelling of airport traffic tables on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``paxflow.sources``   – explicit schemas, table readers, CSV and codebook storage
* ``paxflow.functions`` – column expressions (label positions, null-aware mismatch, normal forms)
* ``paxflow.operators`` – reusable table operators (dedupe, consecutive ids, encoding,
  audits, grouped statistics, correlation, MLlib models, marketplace settlement, quotes)
* ``paxflow.plans``     – the jobs built from them: traffic cleaning and analysis,
  price-category models, marketplace settlement and holding valuation
* ``paxflow.streaming`` – the same jobs on Structured Streaming with restartable sinks
"""

__version__ = "0.1.0"
