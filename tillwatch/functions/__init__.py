"""Row-level building blocks: column expressions, and the NumPy steps that tasks run."""
