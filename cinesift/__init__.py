"""cinesift: a PySpark engine for turning messy, overlapping film sources into
analysis-ready tables.

Modules:
  sources    readers for the scrape, the catalog and the ratings, and the JSON record parser
  functions  column expressions: scraped values, money, dates, durations, casts, ids
  operators  DataFrame operators: record rules, dedup, profiles, histograms, reconciliation
  plans      the jobs of the refresh built from those operators
  sinks      Parquet and JDBC targets
  streaming  Structured Streaming jobs over arriving ratings
  jobs       every job as a function of (session, folder of Parquet tables)

``python -m cinesift --list`` prints the jobs; ``python -m cinesift JOB FOLDER --output DIR``
runs one and writes its result.
"""

__version__ = "0.1.0"
