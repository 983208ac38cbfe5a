"""riskframe: credit-risk analytics on Spark.

Profiles transaction tables, rolls them up into per-customer recency,
frequency, monetary and behavioural features, caps outliers, segments
customers, derives proxy risk labels, and trains, tunes, evaluates and
batch-scores classifiers - all with Spark DataFrames and ``pyspark.ml``.

Subpackages:

* ``sources``    - declared-schema readers and writers (landed tables, CSV
  export lines, batch manifests, the stored feature table)
* ``functions``  - column expressions and table-wide statistics (elapsed
  days, distributed exact quantiles, safe correlation)
* ``operators``  - DataFrame -> DataFrame building blocks (RFM, features,
  labels, profiling, preprocessing, segmentation, sampling, models,
  evaluation)
* ``plans``      - whole jobs composed from the operators
* ``streaming``  - Structured Streaming and incremental (batch-merge) jobs
"""

__version__ = "0.1.0"
