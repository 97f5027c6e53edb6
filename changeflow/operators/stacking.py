"""Union multiple DataFrames into one labeled result."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label: str = "layer", **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, prepending each one's name as ``label``. Missing columns become null."""
    labeled_dfs = (df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
