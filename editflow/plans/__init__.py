"""Complete jobs. Each takes ``(spark, folder)``, reads the landed tables under
``folder`` (``<folder>/<table>.parquet``) and returns its result as a DataFrame;
jobs that publish write their output under the session's shared folder first
and return what they wrote."""
