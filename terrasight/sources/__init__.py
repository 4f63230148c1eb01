"""Input tables (declared schemas, readers) and output tables (writers)."""
