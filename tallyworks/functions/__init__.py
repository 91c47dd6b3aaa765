"""Column expressions and a few vectorized kernels that run on executors."""
