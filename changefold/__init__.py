"""changefold: keep tables up to date from keyed change logs, on Spark.

Keyed logs of upserts and deletes become current tables; membership lists are
expanded into user-to-group records with retractions; changing tables are
joined by primary or foreign key; and per-group member lists are maintained as
members arrive, move and leave -- in batch and in Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
