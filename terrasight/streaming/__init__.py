"""Incremental jobs over input tables read as a stream of files."""
