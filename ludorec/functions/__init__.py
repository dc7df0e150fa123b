"""Column expressions, and the numpy and Arrow kernels that run inside tasks."""
