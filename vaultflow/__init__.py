"""vaultflow: an insert-only Data Vault and order-analytics marts on Apache Spark.

Landing feeds (monthly change extracts of an online marketplace) are staged
with audit columns, loaded into hash-keyed hubs, links and history-keeping
satellites, rolled up into a business vault and published as marts.  Every
step is a DataFrame transformation, so Catalyst plans the work and Spark
distributes it.
"""

__version__ = "0.1.0"
