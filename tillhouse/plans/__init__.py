"""The lake's batch jobs.

A job takes a session and a data folder with one `<name>.parquet` per input table, and returns a DataFrame.
Jobs that store something also take `lake_root`; without it they write to a lake that is thrown away.
`tillhouse.plans.jobs` lists them, and `tillhouse.plans.refresh` runs the whole lake from its CSV sources.
"""
