"""Subscription retention analytics on Spark.

The package turns four raw tables of a subscription service (members, billing
transactions, daily listening logs and churn labels) into profiles, per-member
history and usage features, balanced training sets and fitted churn models.

Layout:

* ``sources``    reading the raw tables with explicit schemas, ingest jobs,
                 feature folders and libsvm exports;
* ``functions``  column expressions (date parsing, one-hot blocks, hashing);
* ``operators``  DataFrame -> DataFrame building blocks;
* ``models``     Spark ML stages and model reports;
* ``plans``      named jobs that read a table folder and return a result;
* ``streaming``  Structured Streaming versions of the incremental jobs;
* ``session``    the settings the jobs are designed for at scale;
* ``__main__``   ``python -m tenure JOB DATA_DIR`` runs any named job.
"""

__version__ = "0.1.0"
