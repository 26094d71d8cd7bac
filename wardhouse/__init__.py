"""wardhouse: a layered (bronze / silver / gold) hospital-records warehouse on Spark.

Daily extracts of patients, payers, encounters and procedures are landed as dated
Parquet partitions, cleaned, folded into type-2 dimensions with surrogate keys,
loaded into facts through point-in-time joins and rolled up into a daily mart.
Every step is a DataFrame transformation planned by Catalyst; the load functions
add the I/O, rerun guards and integrity checks around them.
"""

__version__ = "0.1.0"
