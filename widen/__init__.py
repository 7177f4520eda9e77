"""widen: turn normalised relational tables into wide, analysis-ready ones on Spark.

Sub-packages:

* ``sources``   - reading the bank and movie tables by name or location, staging
  selections, nested records and their flattening.
* ``functions`` - reusable column expressions (ordering keys, JSON text, reasons).
* ``operators`` - DataFrame-to-DataFrame building blocks: first-match lookups and
  their chains, co-groups, data-quality rules, profiling, graph searches.
* ``plans``     - the end-to-end jobs: ledgers, credits tables, lookup chains,
  incremental merges, key discovery, genre learning.
* ``streaming`` - the same jobs over tables read as Structured Streaming sources.
"""

__version__ = "0.1.0"
