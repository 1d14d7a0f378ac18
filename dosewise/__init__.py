"""dosewise: campaign dose analytics on Spark DataFrames.

The package turns the published tables of a regional vaccination campaign
(areas, population, sites, the daily summary and the per-site dose feed)
into reports, checks and current-state tables. Every job is a composition
of DataFrame operations, planned by Catalyst and run by the executors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
