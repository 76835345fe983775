"""dailypulse: app-activity analytics on Spark.

Ingests, archives and routes JSON app logs, keeps each device's first launch of
the day, counts daily active devices, keeps the results in day-partitioned,
versioned tables with idempotent upserts and resumable offsets, and searches a
nested document collection with text matching, exact filters, sorting, paging and
highlighting.  Everything is expressed with the DataFrame and Structured
Streaming APIs so that Catalyst plans the work and it scales with the cluster.
"""

LAUNCH_TOPIC = "spark_start_logger"
EVENT_TOPIC = "spark_event_logger"
DAU_GROUP = "spark_dau_logger"
