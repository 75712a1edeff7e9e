"""boxstar: a PySpark engine for building and querying a film-revenue star schema.

The package stages raw box-office revenue records, raw revenue CSV lines and
raw film-metadata API responses, loads them into a star schema of Parquet
tables (calendar, distributor, movie, genre and people dimensions, four
bridge tables and a revenue fact) without duplicating rows on reruns, checks
key constraints, and answers revenue rankings and reports over the result.

Layout:

- ``functions``: column expressions (text cleaning, id and date helpers).
- ``sources``: readers and parsers for the raw inputs (tables, CSV lines,
  JSON API responses, HTTP enrichment).
- ``operators``: DataFrame-to-DataFrame building blocks (dense keys,
  skew-aware joins, dimension, fact and bridge loads, checks, rankings,
  reports, data-quality audits, approximate statistics, graph components).
- ``plans``: the warehouse storage and the end-to-end jobs built from the
  operators.
- ``streaming``: Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
