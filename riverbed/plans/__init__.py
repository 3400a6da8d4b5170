"""Named jobs.  Each public job is a function ``(spark, data_dir, **params)``
returning a DataFrame; ``data_dir`` holds one ``<table>.parquet`` per feed."""
