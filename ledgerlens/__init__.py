"""Company-fundamentals analytics on Spark.

Reads landed regulatory filings (annual statements and share-capital
forms), a company registry, a ticker map and daily quotes, and builds a
ticker-by-year indicator history, valuation multiples, a current snapshot and
a data-quality report, all as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
