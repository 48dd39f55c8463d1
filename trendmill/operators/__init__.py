"""DataFrame-to-DataFrame operators and the ``pyspark.ml`` stages that learn cleaning and labelling state."""
