"""Detect spelling variants of the same name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from changeflow.functions.text import normalize_nfc, folded, normalize_whitespace
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Map each less frequent spelling of a name to its canonical form, ``usual_spelling``.

    Spellings are variants if they differ only in case, whitespace or Unicode composition. The most
    frequent is canonical, with ties broken by code point order. ``spelling_rows`` counts the rows
    with this spelling, and ``name_rows`` counts those with any spelling of the name.
    """
    spelling_counts = materialize(
        df.where(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("spelling_rows"))
        .withColumn("_name", folded(normalize_nfc(normalize_whitespace(col(column)))))
    )
    most_frequent = F.min(struct((-col("spelling_rows")).alias("rarity"), column))[
        column
    ]
    names_with_variants = (
        spelling_counts.groupBy("_name")
        .agg(
            most_frequent.alias("usual_spelling"),
            F.sum("spelling_rows").alias("name_rows"),
            count("*").alias("_spellings"),
        )
        .where(col("_spellings") > 1)
    )
    return (
        join_many_to_one(
            spelling_counts,
            materialize_with_stats(names_with_variants),
            ["_name"],
            "inner",
        )
        .where(col(column) != col("usual_spelling"))
        .select(column, "usual_spelling", "spelling_rows", "name_rows")
    )
