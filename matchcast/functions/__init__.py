"""Column expressions composed from built-in Spark functions, and Arrow helpers for the numeric kernels."""
