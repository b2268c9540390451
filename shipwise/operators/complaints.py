"""Which words set bad reviews apart from the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions.timing import is_bad_review

#: A letter of any script with the letters and combining marks that follow it.
TERM = r"(\p{L}[\p{L}\p{M}]*)"


def terms_of(text: str) -> Column:
    """The lower-cased terms of a text; none for a null."""
    found = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TERM))
    return F.transform(found, F.lower)


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per term, the bad and the other reviews that contain it, and ``lift``:
    how many times more frequent it is among the bad ones.

    Each review of an order counts once, and only if it has a term. Reviews are
    counted per term before they are shuffled, so a word that all reviews
    contain is one row for each task."""
    distinct = reviews.dropDuplicates(["review_id", "order_id"])
    terms = F.array_union(terms_of("review_comment_title"), terms_of("review_comment_message"))
    found = distinct.select(is_bad_review("review_score").alias("bad"), terms.alias("terms")).filter(F.size("terms") > 0)
    # No term is empty: the empty one counts all reviews.
    counts = found.select("bad", F.explode(F.concat(F.array(F.lit("")), "terms")).alias("term")).groupBy("term")
    counts = counts.agg(F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_other"))
    totals = F.broadcast(counts.filter("term = ''").select(F.col("n_bad").alias("all_bad"), F.col("n_other").alias("all_other")))
    share = lambda n, of: F.try_divide(F.col(n), F.col(of))
    return counts.filter("term <> ''").crossJoin(totals).select(
        "term", "n_bad", "n_other", F.try_divide(share("n_bad", "all_bad"), share("n_other", "all_other")).alias("lift")
    )
