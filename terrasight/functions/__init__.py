"""Column-level building blocks: they return Columns, never run a job."""
