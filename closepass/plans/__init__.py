"""Composed jobs and the named queries over a folder of stored tables.

Every query function takes a SparkSession and the folder that holds the tables, and returns a
DataFrame; the jobs among them also write their outputs below the session's shared folder.
"""
