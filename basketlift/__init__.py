"""basketlift: retail transaction analytics, product recommendation and uplift
targeting as Spark DataFrame and MLlib jobs.

Layout:

* ``sources``   reading invoice tables and landed text files, writing outputs
* ``functions`` reusable column expressions (cleaning rules, day counts, scores)
* ``operators`` DataFrame -> DataFrame building blocks (cleaning, features,
  baskets, ranking, experiments, evaluation, targeting, recommender, uplift)
* ``plans``     end-to-end jobs that read a folder of tables and return a result
* ``streaming`` Structured Streaming versions of the ingest and resolve jobs
"""

__version__ = "0.1.0"
