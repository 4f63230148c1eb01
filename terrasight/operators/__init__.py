"""DataFrame-in, DataFrame-out steps that the jobs compose."""
