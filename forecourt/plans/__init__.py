"""Predefined plans: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Plans that persist tables or models also take an ``output`` folder. Rerunning a plan with the same
folder resumes or refreshes it. If omitted, a new folder under ``spark.checkpoint.dir`` is used.
"""
