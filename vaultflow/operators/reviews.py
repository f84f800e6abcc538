"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.operators.analytics import current_reviews

#: Reviews with this score or a lower one are complaints.
LOW_SCORE = 2


def review_words(text: str | Column) -> Column:
    """The words of a text in lower case: runs of letters and combining marks of any script."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def complaint_words(sat_order_review: DataFrame) -> DataFrame:
    """Per word: the reviews that contain it, how many of them score low, their mean score, and the word's lift.

    A lift of 2 means that reviews with the word score low twice as often as reviews with words do in general.  Only
    each review's current version counts, and a word counts once per review.
    """
    low = F.count_if(F.col("review_score") <= LOW_SCORE)
    said = (
        current_reviews(sat_order_review)
        .where(F.col("review_score").isNotNull())
        .select("review_score", F.array_union(review_words("review_comment_title"), review_words("review_comment_message")).alias("words"))
        .where(F.size("words") > 0)
    )
    total = said.agg(F.count(F.lit(1)).alias("reviews"), low.alias("low")).first()
    low_share = total["low"] / total["reviews"] if total["low"] else None
    return (
        said.select("review_score", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            low.alias("low_reviews"),
            F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        )
        .withColumn("lift", F.col("low_reviews") / F.col("reviews") / F.lit(low_share).cast("double"))
    )
