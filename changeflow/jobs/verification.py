"""Read-only data quality checks for the order tables."""

from pyspark.sql import DataFrame

from changeflow.operators.profiles import compute_table_health
from changeflow.operators.stacking import union_with_label
from changeflow.orders import CLEANSER


def summarize_layer_health(**layers: DataFrame) -> DataFrame:
    """Return one row of health metrics per layer.

    Reports the row count, missing and duplicate IDs, invalid rows and latest update.
    """
    return union_with_label(
        **{name: compute_table_health(df, CLEANSER) for name, df in layers.items()}
    )
