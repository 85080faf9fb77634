"""connscrub: clean and profile network connection logs with Spark.

Operators are plain functions on DataFrames and Columns built from Spark's own
expressions; `connscrub.plans` chains them into the cleaning pipeline and its
reports, `connscrub.sources` reads landing folders and writes CSV folders, and
`connscrub.streaming` runs the same rules on arriving data.
"""

__version__ = "0.1.0"
