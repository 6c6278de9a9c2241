"""amity: friend recommendation (link prediction) on large social graphs, on Spark.

From uploaded friend lists and user profiles the library finds pairs of users who
share many friends, describes each pair with relationship and demographic
features, trains tree and logistic models on known friendships, and writes each
target user's best new connections.  Every step is a DataFrame transformation,
so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   -- reading the input tables and text uploads, writing and
  reading back intermediate tables and the final gzip lists.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks (graph, profiles,
  vectors, ranking, metrics, models, data-quality reports).
* ``plans``     -- the whole jobs: mining, training, recommendation, evaluation.
* ``jobs``      -- one function of ``(spark, data_dir)`` per named query.
* ``streaming`` -- reserved; the recommendation flow is a batch job.
"""

__version__ = "0.1.0"
