"""Batch jobs.

Each job takes a SparkSession and the input directory, and returns its result as a DataFrame.
Jobs that also write tables accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that can be expressed in plain SQL have an equivalent query in `sql/<job>.sql`.
"""
