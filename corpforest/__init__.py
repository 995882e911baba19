"""corpforest: corporate group hierarchies and land ownership on Spark.

The library turns two raw tables -- company relations (company, name, parent)
and land ownership (parcel, owner) -- into a distributed hierarchy index and
answers group, report, lookup, data-quality and change-feed questions as Spark
DataFrame jobs.  Every public function takes and returns DataFrames; paths are
arguments, and the caller owns the SparkSession.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
