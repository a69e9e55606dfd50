"""recordflow: ordering, converting and publishing record data on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``recordflow.sources``   - text lines, byte-offset lines, file listings,
  SequenceFiles and JDBC tables as DataFrames;
* ``recordflow.functions`` - column expressions: integer-pair tokens, the
  multiply-by-127 shard rule, key/value splitting, delimited-record quoting;
* ``recordflow.operators`` - parsing, secondary sort, grouped reports, range
  shards, sketches, sinks with save modes, committed output and partitioned
  table inserts;
* ``recordflow.plans``     - complete batch jobs of the form ``job(spark, base)``
  that read the input tables under ``base`` and return a DataFrame;
* ``recordflow.streaming`` - the same jobs as restartable Structured Streaming
  queries.
"""

__version__ = "0.1.0"
