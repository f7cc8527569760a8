"""ETL job run monitoring on Spark: maintain one current row per run and report on the runs."""
