"""mailstats: email-corpus analytics on Spark.

Raw message files, zip archives of mailbox exports and a live delivery feed
become a messages table; recipient rankings, word-length and word-count
figures, per-mailbox and per-message reports and correspondence-graph
measures are computed from it as DataFrame plans.

- ``mailstats.functions``: column expressions and the text rules' patterns.
- ``mailstats.sources``: file tables, directory trees, archives, incremental builds.
- ``mailstats.operators``: DataFrame-to-DataFrame operators.
- ``mailstats.streaming``: the live feed as Structured Streaming jobs.
- ``mailstats.plans``: whole jobs over a folder of tables, ``(spark, tables_dir)``.
"""
