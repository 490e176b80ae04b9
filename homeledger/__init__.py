"""Spark-native analysis of residential real-estate MLS extracts.

Combines monthly sold and listing extracts, profiles them, enriches them with
monthly mortgage rates and flags data-quality problems, as DataFrame
operators that Catalyst plans and the cluster runs.
"""

__version__ = "0.1.0"
