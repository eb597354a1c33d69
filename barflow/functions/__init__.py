"""Column expressions: they describe a computation and never run one."""
