"""churnscope: customer analytics for marketplace order data on Apache Spark.

The package turns raw order, line, payment, review, product, buyer, seller and
geolocation tables into one order fact, and derives from it RFM scores and churn
risk, ABC/XYZ segments and their monthly timelines, cohort retention, map feeds,
customer features, clusters and churn classifiers, plus data-quality, sales,
delivery and review reports.

Layout:

* ``sources``   - declared table schemas, loaders, file readers and writers
* ``functions`` - column expressions (elapsed time, months, bins, labels)
* ``operators`` - reusable DataFrame building blocks (cleaning, statistics,
  global ordering, quantiles)
* ``plans``     - the jobs users run: one function per report or label table
* ``streaming`` - the incremental RFM job on Structured Streaming
"""

__version__ = "0.1.0"
