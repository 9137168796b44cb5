"""Structured Streaming versions of the incremental jobs.

Every job takes a streaming DataFrame (typically ``readStream`` over a
landing folder), a store folder and a checkpoint folder on shared storage.
Outputs are written per micro-batch epoch into ``epoch=<n>`` folders
(overwritten if an epoch is retried) or through the batch-id commit log of
``sources.store.LoadStore``; with the checkpoint, a restarted stream neither
loses nor repeats rows.
"""
