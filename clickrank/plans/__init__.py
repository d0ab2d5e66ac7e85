"""End-to-end batch jobs: each takes a SparkSession and a data folder."""
