"""What people write in reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import parse_integral
from martstar.operators.relational import keep_first, require_present

#: A letter, then letters and the marks that belong to them, in any script.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"


def distinct_words(*texts: str) -> Column:
    """The different words of some text columns, in lower case. NULL texts have none."""
    found = [F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)) for text in texts]
    return F.array_distinct(F.transform(F.concat(*found), F.lower))


def review_words_by_score(raw_reviews: DataFrame) -> DataFrame:
    """How common each word is among the reviews of each score, and how much more so than among all
    reviews (``lift``). A review counts once for each of its words; reviews without words don't count."""
    kept = keep_first(require_present(raw_reviews, "review_id", "order_id"), ["review_id"])
    texts = kept.select(parse_integral("review_score").alias("review_score"),
                        distinct_words("review_comment_title", "review_comment_message").alias("words")).where(F.size("words") > 0)
    per_score = texts.groupBy("review_score").agg(F.count(F.lit(1)).alias("_reviews"))
    n_reviews = per_score.agg(F.sum("_reviews")).scalar()
    counts = texts.select("review_score", F.explode("words").alias("word")).groupBy("review_score", "word").agg(
        F.count(F.lit(1)).alias("n_reviews"))
    anywhere = counts.groupBy("word").agg(F.sum("n_reviews").alias("_anywhere"))
    scores = per_score.withColumnRenamed("review_score", "_score")
    share = F.col("n_reviews") / F.col("_reviews")
    return counts.join(scores, F.col("review_score").eqNullSafe(F.col("_score"))).join(anywhere, "word").select(
        "review_score", "word", "n_reviews", share.alias("share"), (share / (F.col("_anywhere") / n_reviews)).alias("lift"))
