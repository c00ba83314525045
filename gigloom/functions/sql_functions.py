"""SQL functions for analysts who query the tables with Spark SQL.

``average_rating_of(user_id)`` returns the same value as
``gigloom.operators.metrics.average_rating``: the half-up mean rating received,
as decimal(3,2), 0.00 when never reviewed.  Used over a whole table, Spark
decorrelates the subquery into one aggregate and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_rating_function(spark: SparkSession, reviews: DataFrame, view: str = "gigloom_reviews",
                             name: str = "average_rating_of") -> None:
    reviews.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(uid BIGINT) RETURNS DECIMAL(3,2)
        RETURN (
          SELECT CAST(coalesce((200 * sum(rating) + count(*)) div (2 * count(*)), 0) / 100 AS DECIMAL(3,2))
          FROM {view} WHERE reviewee_id = uid
        )""")
