"""Batch jobs.

Each job takes a SparkSession and the input data directory and returns its main result as a
DataFrame. Jobs that write files also take ``output_dir``; jobs that share the persisted clean table
or a saved model take ``store_dir``. Where a job's result can be expressed in SQL, a ``.sql`` file
of the same name sits alongside it, and the tests validate the job against that query.
"""
