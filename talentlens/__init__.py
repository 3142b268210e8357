"""talentlens: people analytics on Spark.

Compares an employee roster with market pay, vacancy and labour-supply
benchmarks and with job postings; scores retirement and succession risk;
extracts skills from job descriptions with TF-IDF; finds each employee's
missing skills; computes dashboard measures and checks data quality.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so the work is planned by Catalyst and runs on the
executors. ``talentlens.plans`` wires operators to the Parquet tables of a
data folder; ``talentlens.streaming`` holds the continuous ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
