"""Column-level building blocks: hashing, calendar transforms, aggregation
primitives and text cleaning. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
