"""storelens: store analytics for a digital music shop, built on Spark DataFrames.

Subpackages:

* sources    - declared schemas, loading the seven store tables, snapshot writes
* functions  - column expressions (exact ratios, names, month keys)
* operators  - reusable DataFrame operators (data quality, pair counting, graph components)
* plans      - the analyses and whole jobs, each a function of a store or of (spark, path)
* streaming  - Structured Streaming jobs over the invoice and invoice-line feeds
"""

__version__ = "0.1.0"
