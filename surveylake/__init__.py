"""surveylake: Spark jobs for coded survey microdata and the tables around it.

The library turns raw survey files and their data dictionary into typed and
feature-encoded tables, builds prediction tasks and evaluates models with
MLlib, and runs the upkeep jobs of a small lakehouse: profiling, outlier
trimming, layout changes, compaction, change history and audit-before-publish.

Every operator is a DataFrame transformation; every job reads tables by path
and writes under a workspace folder taken from the Spark session.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
