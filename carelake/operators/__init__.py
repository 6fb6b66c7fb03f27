"""DataFrame -> DataFrame building blocks, grouped by clinical domain."""
