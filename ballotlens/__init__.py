"""ballotlens: Spark jobs over voting-machine event logs, zone registries,
delivered log archives and data-portal listing pages.

Every public function is a plain ``DataFrame -> DataFrame`` step (or a query
taking ``(spark, data_dir)``) so jobs compose with ``DataFrame.transform`` and
leave planning to Catalyst.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
