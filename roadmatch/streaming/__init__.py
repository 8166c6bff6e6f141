"""Structured Streaming jobs: micro-batches written per batch id, restartable from a checkpoint.

Every job writes each micro-batch into its own ``batch_id=<n>`` folder with
``overwrite``, and looks only at folders of earlier batches, so a batch that is
replayed after a failure replaces its own output and changes nothing else.
"""
