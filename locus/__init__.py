"""locus: Spark jobs that clean, code and link location-based survey data.

Operators are DataFrame -> DataFrame functions written in built-in Spark
expressions; pipelines compose them and return named DataFrames.
"""

__version__ = "0.1.0"
