"""Column-level helpers: every one is a built-in Spark expression, so it stays
inside whole-stage code generation."""
