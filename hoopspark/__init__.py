"""hoopspark: basketball league analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame that answers for
all teams, players, games or matchups at once; a single lookup is a filter on
the result.  Subpackages:

- ``functions``: Column expressions (rounding, accent folding, season labels).
- ``sources``: declared schemas, readers for landed extracts, warehouse writes.
- ``operators``: cleaning, views, features, reports, similarity, models.
- ``plans``: one job per query, taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over landing game-log files.
"""

__version__ = "0.1.0"
