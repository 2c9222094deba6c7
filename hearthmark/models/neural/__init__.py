"""Data-parallel neural network regression, which Spark ML does not provide.

`network` runs distributed training and scoring. `objective`, `adam` and `layers` implement the
per-batch computations within each task.
"""
