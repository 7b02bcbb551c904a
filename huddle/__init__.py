"""huddle: football statistics analytics on Spark.

Ingest landing folders of CSV/JSON files into catalog tables, answer
star-schema questions over team-game and player-game facts, profile the
model features, train and explain a win-probability regression tree with
MLlib, and score stored or streaming JSON requests in bulk.

Every job is a function that takes DataFrames (or a SparkSession and a
folder of Parquet tables) and returns a DataFrame, so Catalyst plans the
whole job and nothing but small metadata reaches the Spark driver.
"""

__version__ = "0.1.0"
