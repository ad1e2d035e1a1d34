"""Payment-transaction analytics on Spark.

Ingests landed transaction records, keeps the latest delivered state of each payment,
derives calendar, bucket and flag columns, and answers platform, segment, reliability,
fraud and concentration questions as DataFrame jobs; also carries the fraud-model
pipeline (label codes, exact stratified split, minority oversampling, boosted trees,
curve metrics) and the data side of a filterable dashboard.
"""

__version__ = "0.1.0"
