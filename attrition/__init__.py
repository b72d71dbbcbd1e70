"""attrition: customer-churn analytics on retail invoice lines, built on Spark.

The package turns raw invoice lines into per-customer, per-window behaviour
features with a churn label, prepares them for modelling (outlier clipping,
one-hot encoding, standard scaling), trains and compares MLlib classifiers,
and evaluates scored customers.  Every step is a DataFrame -> DataFrame
function so that Catalyst plans the whole chain and the work is spread over
the cluster.

Sub-packages:

* ``sources``   -- table readers, the CSV export reader and the sinks.
* ``functions`` -- reusable column expressions (ids, guarded ratios, clipping).
* ``operators`` -- the data operators: cleaning, daily rollup, windows,
  features, outliers, encoding, scaling, sampling, checks, models, metrics.
* ``plans``     -- end-to-end jobs and the ready-made reports that read the
  tables from a data folder.
* ``streaming`` -- continuous and incremental variants of the ETL.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
