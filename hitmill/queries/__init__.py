"""Ready-to-run jobs over a log warehouse: a directory containing the tables in `hitmill.sources.tables`.

Every function takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output use a new
scratch directory and return the stored data, and jobs that post get recorded responses from the
`tracker_replies` table, so all of them are safe to use as dry runs. To write to persistent storage or
post to a real tracker, call the underlying functions directly.
"""
