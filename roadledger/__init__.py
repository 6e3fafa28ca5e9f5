"""Build a history that Spark can query from periodic snapshots of a road-incident feed.

The feed only reports active incidents. Comparing consecutive polls determines when each incident
appeared and disappeared, and the resulting lifetimes support point-in-time queries.
"""

__version__ = "0.1.0"
