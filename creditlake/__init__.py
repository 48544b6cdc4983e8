"""Lending analytics on Apache Spark.

Loads loan, customer, transaction and risk feeds in batch and as streams,
cleans and versions them, segments customers by lifetime value, trains and
applies credit-risk classifiers, reports on compute and storage cost, and
publishes masked, audited and shareable datasets.
"""

__version__ = "0.2.0"
