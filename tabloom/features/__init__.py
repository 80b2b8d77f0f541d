"""Feature preprocessing as ``pyspark.ml`` stages that are fitted once and applied to any DataFrame."""
