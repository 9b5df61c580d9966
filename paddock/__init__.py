"""paddock: a Spark-native results lakehouse for motor-racing feeds.

Dated deliveries of eight feeds (circuits, races, constructors, drivers,
results, pit stops, lap times, qualifying) are loaded into typed, partitioned
Parquet tables of a *processed* layer, kept current with de-duplication,
partition overwrite and keyed upserts, and widened into a *presentation*
layer: race results, season standings and a top-ten score table that compares
eras. Reports and lap analytics read those stored tables.

Everything is written with the DataFrame and SQL APIs of stock Apache Spark.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
