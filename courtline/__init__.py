"""courtline: entity-by-date form analytics on Spark.

Cleans and audits raw box scores and game feeds, rolls lines up to team-games,
smooths points over time, pairs teams into matchups, profiles the results and
fits, evaluates and applies regression models. Every job is a DataFrame plan
(or a pyspark.ml stage) that Spark partitions and shuffles; nothing is
collected to the driver except model statistics and weights.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
