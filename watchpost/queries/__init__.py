"""Entry points for all analyses and jobs, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as Parquet or CSV. Jobs that write also accept a ``folder``
for their outputs and state, and either resume from or overwrite its contents. It defaults to a
scratch directory that lasts until the application exits.
"""
