"""quarry: Spark jobs for record linkage, artist recommendation, land-cover
classification, connection clustering and wiki TF-IDF.

Every operator is a plain function over DataFrames.  Parsing, joins,
aggregation and ranking run as Spark SQL expressions inside the JVM; model
fitting uses ``pyspark.ml``.  The named reports in :mod:`quarry.plans` read a
folder of Parquet tables and return a DataFrame.
"""

__version__ = "0.1.0"
