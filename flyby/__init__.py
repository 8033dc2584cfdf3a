"""flyby: batch and streaming analytics for near-Earth-object close-approach data on Spark.

The package turns raw responses of a daily near-Earth-object feed into three stored
tables (objects, close approaches, orbiting bodies) and answers questions over them.
Everything is expressed with DataFrames so that Catalyst plans the work and it scales
from a laptop to a cluster:

* ``flyby.functions`` -- column expressions (time handling, name cleaning, units,
  JSON type checks).
* ``flyby.sources`` -- readers: stored tables, raw responses, saved feed files, the
  HTTP feed as a Spark data source, JDBC export.
* ``flyby.operators`` -- feed flattening and validation, keyed writes (upserts,
  appends, new bodies), integrity checks, connected components.
* ``flyby.plans`` -- analytical queries over the stored tables and over the feed
  history, and the daily load job.
* ``flyby.streaming`` -- the same load and alerting logic as restartable
  Structured Streaming jobs.
"""

__version__ = "0.1.0"
