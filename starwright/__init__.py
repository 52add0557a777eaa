"""starwright: a Spark-native sales warehouse.

Raw CRM and ERP extracts land in typed bronze tables, are cleansed into silver
tables and modelled into a gold star schema (two dimensions and one fact).
Every step is a plain function from DataFrames to DataFrames built on
built-in Spark expressions, so Catalyst plans the whole chain and the same
code runs on a laptop or a cluster.

Sub-packages:

* ``functions`` - column-level rules (trimming, decoding, parsing, repairs).
* ``operators`` - reusable DataFrame operators (deduplication, surrogate keys,
  dimension joins, data-quality checks, sketches, segmentation).
* ``sources``   - feed schemas, extract-line parsing, warehouse storage.
* ``plans``     - the table pipelines (bronze, silver, gold) and reports.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
