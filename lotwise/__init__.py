"""lotwise: dealership analytics as Spark DataFrame jobs.

Reports, searches, exports, batch table changes and data-quality checks for a
chain of used-car stores, written as DataFrame plans that Catalyst optimises
and that scale out with the cluster.
"""

__version__ = "0.1.0"
