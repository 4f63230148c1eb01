"""terrasight: air-quality and land-use analytics as Spark DataFrame jobs.

Subpackages:
  sources    declared input schemas, readers and table writers
  functions  Column-level building blocks (bands, hashes, indices, tiles, text)
  operators  DataFrame-in, DataFrame-out steps (ranking, geometry, raster, forest)
  plans      the named jobs, each a function of (spark, data_dir)
  streaming  incremental versions of the jobs over a stream of input files
"""
