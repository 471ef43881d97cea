"""Column expressions and the numeric routines that run on executors."""
