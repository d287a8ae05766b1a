"""cratekit: Spark jobs for crate-order and invoicing analytics.

Every job is a lazy DataFrame transformation built from Spark SQL built-ins,
so the same code runs in local mode or on a cluster. Importing the package
starts no session and runs no job.
"""

__version__ = "0.1.0"
