"""marquee: box-office chart analytics on Spark.

The library turns stored chart pages and crawl hand-over payloads into a keyed
daily revenue fact table and a movie dimension, copies both incrementally into a
date-partitioned lake, and publishes per-title revenue and rank-movement
reports.  Every step is a DataFrame-to-DataFrame operator; only the modules in
``sources`` and the jobs in ``plans`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
