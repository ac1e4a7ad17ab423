"""plinth: batch and streaming analytics jobs written on the Spark DataFrame API.

The package is organised by what each layer does:

* ``plinth.sources``   – reading raw inputs (text, delimited records, tables) and
  splitting them into typed rows plus a quarantine of rejected rows.
* ``plinth.functions`` – Column expressions (tokenizers, strict number parsing,
  hashing) that stay inside Spark's code-generated stages.
* ``plinth.operators`` – DataFrame-to-DataFrame operators: counting, top-k,
  sketches, k-means, nearest neighbours, splits, metrics, factor models.
* ``plinth.streaming`` – Structured Streaming versions of the counting jobs with
  checkpointed state and idempotent keyed sinks.
* ``plinth.plans``     – the end-to-end jobs, each a function of
  ``(spark, folder)`` that reads the input tables from ``folder``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
