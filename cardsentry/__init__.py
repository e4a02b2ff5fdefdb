"""Card-transaction fraud scoring on Spark.

The package scores card transactions with five business rules, derives
time, per-card and categorical model features, splits by time, rebalances
the rare fraud label with distributed SMOTE, trains a boosted-tree model
with Spark ML and reports how rules and model compare.

Layout:

* ``functions``  column expressions (strict time parsing, flags, ratios)
* ``sources``    readers and writers: transactions, CSV uploads, ingest,
                 predictions table, model store
* ``operators``  DataFrame -> DataFrame stages: rules, features, split,
                 oversampling, scaling, classifier, metrics, profiles
* ``plans``      whole jobs and one function per named query
* ``streaming``  Structured Streaming versions of the rule and model jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
