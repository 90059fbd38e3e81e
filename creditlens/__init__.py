"""creditlens: loan analytics and default prediction on Apache Spark.

The package is organised the way a Spark job is:

* ``sources``    – reading loan tables, raw CSV lines and writing reports;
* ``functions``  – Column expressions (decoders, buckets, money arithmetic);
* ``operators``  – DataFrame -> DataFrame building blocks (dedup, shares,
  histograms, skew-safe ordered scans, classifier metrics, feature encoding);
* ``plans``      – end-to-end jobs, each ``job(spark, data_dir) -> DataFrame``;
* ``streaming``  – Structured Streaming versions of the intake jobs.
"""

__all__ = ["schema"]
