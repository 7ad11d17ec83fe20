"""Spam/ham text classification and clustering as Spark jobs.

Features, model state, predictions and metrics are DataFrames, so every step
runs distributed in batch jobs and inside Structured Streaming micro-batches.

Subpackages:

* ``functions``  column expressions: text cleaning, tokenizers, hashing, labels
* ``sources``    readers for the raw inputs (CSV texts, envelopes, logs, shards)
* ``operators``  DataFrame-to-DataFrame building blocks (features, learners,
                 metrics, batching, model store, envelope packing)
* ``plans``      the named jobs that compose operators over the input tables
* ``streaming``  ``foreachBatch`` jobs over an envelope stream
"""

__version__ = "0.1.0"
