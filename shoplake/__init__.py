"""shoplake: a Spark warehouse pipeline for an online fashion shop.

The library cleans raw catalogue, shopper and booking exports into a bronze
layer, rebuilds a silver star schema from it, carries click events through a
message topic into a typed click table with Structured Streaming, and builds
analytical marts over those layers. Every job is a lazy DataFrame plan; the
only work done on the Spark driver is metadata (schemas, table locations).
"""

__all__ = ["config", "schemas"]
