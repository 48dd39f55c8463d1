"""trendmill: a film-catalog cleaning, labelling, training and evaluation library on Spark.

The library takes a messy catalog export all the way to an evaluated classifier:

* ``sources``   -- reading and writing catalog tables (Parquet, CSV).
* ``functions`` -- column expressions: missing-value tokens, lenient parsing,
  Unicode-aware token splitting, keyed pseudo-random numbers.
* ``operators`` -- DataFrame-to-DataFrame building blocks and ``pyspark.ml``
  stages: profiling, cleaning, quantiles, features, sampling, model, metrics,
  exploration.
* ``plans``     -- the composed jobs (clean, train, evaluate, explore) and one
  function per named report, each taking ``(spark, data_dir)``.

Everything runs as Spark jobs; only small fitted state (medians, a vocabulary,
a threshold, a rare-category list, a forest) is brought to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources"]
