"""packline: production reporting for a seafood-processing plant, on Spark.

Form responses (one row per tray count a crew typed in) are cleaned,
reduced to the sheet's current version of each row, and turned into daily
reports, yield tables, trends, data-quality checks and request answers.
Every report is a lazy DataFrame built from Spark's own functions, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
