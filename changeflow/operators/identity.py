"""Identity resolution: find the contact records that belong to the same person.

Contacts sharing an email address or phone number are linked only to the one with the lowest ID.
This gives the same clusters as linking all pairs, with one edge per contact and identifier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from changeflow.functions.text import digits_only, folded
from changeflow.operators.components import connected_components
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats

# Maps each identifying property to the function that normalizes it for matching.
IDENTIFIER_NORMALIZERS = {"email": folded, "phone": digits_only}
GOLDEN_FIELDS = ("email", "phone", "firstname", "lastname", "company")


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster contacts that ever shared an identifier in an account, directly or transitively."""
    name = col("property_name")
    value = col("property_value")
    normalized_values = [
        when(name == id_type, normalize(value))
        for id_type, normalize in IDENTIFIER_NORMALIZERS.items()
    ]
    join_keys = ["portal_id", "property_name", "spelling"]
    contact_identifiers = (
        events.where(name.isin(*IDENTIFIER_NORMALIZERS))
        .select(
            "object_id",
            "portal_id",
            name,
            coalesce(*normalized_values).alias("spelling"),
        )
        .dropna()
    )
    shared_identifiers = (
        contact_identifiers.groupBy(*join_keys)
        .agg(F.min("object_id").alias("a"), F.max("object_id").alias("highest"))
        .where(col("a") < col("highest"))
    )
    edges = join_many_to_one(
        contact_identifiers,
        materialize_with_stats(shared_identifiers),
        join_keys,
        "inner",
    ).select("a", col("object_id").alias("b"))
    return _with_clusters(events.select("object_id").dropna().distinct(), edges)


def assign_golden_ids(
    contacts: DataFrame, max_contacts_per_identifier: int
) -> DataFrame:
    """Return current contacts with normalized identifiers and their cluster's ``golden_id``.

    An identifier shared by more than ``max_contacts_per_identifier`` contacts is treated as a
    placeholder, such as a shop's own address. It is set to null and excluded from matching.
    """
    normalized = materialize(
        contacts.select("object_id", "last_occurred_at", *GOLDEN_FIELDS).withColumns(
            {
                id_type: normalize(col(id_type))
                for id_type, normalize in IDENTIFIER_NORMALIZERS.items()
            }
        )
    )
    members = normalized
    for id_type in IDENTIFIER_NORMALIZERS:
        valid_identifiers = (
            normalized.groupBy(id_type)
            .agg(
                F.min("object_id").alias(f"{id_type}_hub"), count("*").alias("holders")
            )
            .where(col("holders") <= max_contacts_per_identifier)
            .drop("holders")
        )
        members = join_many_to_one(
            members,
            materialize_with_stats(valid_identifiers),
            [id_type],
            sized_by=normalized,
        ).withColumn(id_type, when(col(f"{id_type}_hub").isNotNull(), col(id_type)))
    members = materialize(members)
    hub_ids = array(*(f"{id_type}_hub" for id_type in IDENTIFIER_NORMALIZERS))
    edges = members.select(explode(hub_ids).alias("a"), col("object_id").alias("b"))
    return _with_clusters(members, edges).select(
        *normalized.columns, col("cluster_id").alias("golden_id")
    )


def build_golden_records(members: DataFrame) -> DataFrame:
    """Merge each cluster into one golden record.

    Each field comes from the most recently active member with a non-empty value.
    """

    def get_latest_non_empty(field: str) -> Column:
        candidate = when(
            col(field) != "", struct("last_occurred_at", "object_id", field)
        )
        return F.max(candidate)[field].alias(field)

    return members.groupBy("golden_id").agg(
        count("*").alias("contacts"), *map(get_latest_non_empty, GOLDEN_FIELDS)
    )


def _with_clusters(contacts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size``. Contacts without edges form singleton clusters."""
    components = connected_components(edges).withColumnRenamed("node", "object_id")
    return contacts.join(components, "object_id", "left").select(
        *contacts.columns,
        coalesce("component", "object_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
