"""Win-probability analytics for freight sales pipelines, built on Spark DataFrames and MLlib.

The package loads and profiles CRM exports of sales opportunity line items, cleans
them, computes value-weighted win rates per sales segment, trains and evaluates a
gradient-boosted win/loss classifier, explains it, and scores every open item.

Sub-packages:

* ``functions`` - column expressions (lenient casts, date repair, status rules, hashing).
* ``sources``   - readers and writers (parquet tables, raw export text, lossless CSV).
* ``operators`` - DataFrame operators (cleaning, segment statistics, profiles,
  metrics, encoding, model, change feed).
* ``plans``     - end-to-end jobs that chain the operators and write their outputs.
* ``streaming`` - Structured Streaming versions of the change-feed and scoring jobs.
"""

__version__ = "0.1.0"
