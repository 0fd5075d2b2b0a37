"""Column-level functions: built-in Spark expressions only, usable in batch and streaming plans."""
