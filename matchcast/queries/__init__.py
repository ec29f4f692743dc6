"""Built-in queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the feeds, and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir`` and read it back.
To control the output paths, call the job in ``matchcast.plans`` or ``matchcast.streaming`` directly.
"""
