"""Match points of interest to polygon grids with Spark, and analyse the result.

``functions``  column expressions: positions, geohashes, rings, WKT, distances
``operators``  DataFrame building blocks: spatial joins, searches, graphs, ordered groups
``kernels``    the few Python routines that run on executors
``sources``    table schemas, CSV, JDBC and transactional tables
``plans``      batch jobs, grouped by topic
``streaming``  Structured Streaming jobs
"""
