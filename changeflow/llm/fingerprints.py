"""Additive document fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Each paragraph is hashed to a vector, and the fingerprint is the sum of these vectors modulo 2**16
in each lane (Bellare and Micciancio, 1997). The hash is therefore independent of paragraph order
and can be updated incrementally on insert or delete, without reading the rest of the text.

Vector entries are small and zero-centered, so the sum is also a linear sketch that can estimate
paragraph overlap between texts. It is not cryptographically secure.
The module uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from changeflow.llm.common.ordering import (
    hash_to_fraction,
    count_below,
    bigint_array_literal,
)

NUM_LANES = 128
MODULUS = 2**16
# Exclusive bound on the absolute value of each paragraph vector entry.
ENTRY_LIMIT = 128
MIN_RANGES = 2000
ROWS_PER_RANGE = 200_000

_HEX_DIGITS = 4


def multiset_hash(text: Column) -> Column:
    """Hash a text to an array of lanes, treating each non-empty line as a paragraph.

    Lines are not normalized. Null or empty text hashes to all zeros.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return transform(
            acc, lambda total, lane: total + xxhash64(lane, digest) % ENTRY_LIMIT
        )

    zeros = array_repeat(lit(0).cast("bigint"), NUM_LANES)
    return aggregate(
        digests, zeros, add_digest, lambda acc: transform(acc, _centered_mod)
    )


def insert_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the hash ``lanes`` with the paragraphs of ``text`` added."""
    return zip_with(
        lanes, multiset_hash(text), lambda lane, delta: _centered_mod(lane + delta)
    )


def delete_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the hash ``lanes`` with the paragraphs of ``text`` removed."""
    return zip_with(
        lanes, multiset_hash(text), lambda lane, delta: _centered_mod(lane - delta)
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two texts, from 0 to 1, to within about 0.1.

    Uses the Tanimoto coefficient of the hash vectors, which is 1 only if they are equal.
    """

    def accumulate(acc: Column, pair: Column) -> Column:
        return struct(
            (acc.common + pair.a * pair.b).alias("common"),
            (acc.apart + (pair.a - pair.b) * (pair.a - pair.b)).alias("apart"),
        )

    def finish(acc: Column) -> Column:
        similarity = greatest(acc.common / (acc.common + acc.apart), lit(0.0))
        return when(acc.apart == 0, 1.0).otherwise(similarity)

    pairs = zip_with(
        left, right, lambda a, b: struct((a * 1.0).alias("a"), b.alias("b"))
    )
    initial = struct(lit(0.0).alias("common"), lit(0.0).alias("apart"))
    return aggregate(pairs, initial, accumulate, finish)


def to_hex(lanes: Column) -> Column:
    """Encode lanes as a lowercase hex string with four digits per lane."""
    digits = transform(
        lanes, lambda lane: F.right(F.hex(lane + 2 * MODULUS), lit(_HEX_DIGITS))
    )
    return lower(array_join(digits, ""))


def from_hex(fingerprint: Column) -> Column:
    """Decode a hex fingerprint into its lanes."""
    digits = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(digits, lambda lane: _centered_mod(conv(lane, 16, 10).cast("int")))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and hex ``fingerprint``. Null text is treated as empty."""
    return documents.select(
        "doc_id", to_hex(multiset_hash(col("text"))).alias("fingerprint")
    )


def measure_edit_sensitivity(documents: DataFrame) -> DataFrame:
    """Compare each text's fingerprint with those of an edited copy and an unrelated text.

    The edit replaces the second half of each text with the start of the *next* document: the one
    with the next lower id, wrapping around from the lowest to the highest. Returns ``doc_id``,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``, and the text's similarity to
    its edited copy (``near_edited``) and to the next document (``near_next``). Null text is treated
    as empty, null ids sort first, and rows with duplicate ids are ordered by text.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts_df = documents.select(col("doc_id").cast("bigint"), text.alias("text"))
    paired_df = _with_next_document(
        texts_df.withColumn("lanes", multiset_hash(col("text")))
    )

    half = floor(col("n_chars") / 2)
    edited_text = concat(
        F.left("text", col("n_chars") - half), F.left("next.text", half)
    )
    edited_df = paired_df.withColumn("n_chars", length("text").cast("bigint"))
    edited_df = edited_df.withColumn("edited", edited_text)
    return edited_df.withColumn("edited_lanes", multiset_hash(col("edited"))).select(
        "doc_id",
        "n_chars",
        "edited",
        to_hex(col("lanes")).alias("fingerprint"),
        to_hex(col("edited_lanes")).alias("edited_fingerprint"),
        tanimoto_similarity(col("lanes"), col("edited_lanes")).alias("near_edited"),
        tanimoto_similarity(col("lanes"), col("next.lanes")).alias("near_next"),
    )


def _centered_mod(total: Column) -> Column:
    """Reduce ``total`` modulo ``MODULUS`` to the residue closest to zero."""
    return (pmod(total + MODULUS // 2, lit(MODULUS)) - MODULUS // 2).cast("int")


def _with_next_document(df: DataFrame) -> DataFrame:
    """Add ``next``, the text and lanes of the row with the next lower id, in one shuffle.

    Rows are range-partitioned by id quantiles. The boundary row of each range is replicated to the
    following range and flagged as ``guest``, with the last range wrapping around to the first.
    """
    df = df.withColumn("key", coalesce("doc_id", lit(-(2**63))))
    upper_bounds = _compute_range_upper_bounds(df.select("key"))
    df = df.withColumn("range", count_below(upper_bounds, col("key")))
    is_boundary = get(bigint_array_literal(upper_bounds), col("range")) == col("key")
    replica_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
    exploded_df = df.withColumn("guest", explode(replica_flags))
    partition_key = (col("range") + col("guest").cast("int")) % max(
        1, len(upper_bounds)
    )
    window = Window.partitionBy(partition_key).orderBy(desc("guest"), "key", "text")
    return exploded_df.withColumn(
        "next", lag(struct("text", "lanes")).over(window)
    ).where("!guest")


def _compute_range_upper_bounds(keys_df: DataFrame) -> list[int]:
    """Return existing keys at roughly even quantiles, sorted and ending with the maximum key."""
    row_count, max_key = keys_df.agg(count("*"), F.max("key")).first()
    if not row_count:
        return []
    num_ranges = max(MIN_RANGES, row_count / ROWS_PER_RANGE)
    # Sample 16 keys per range to keep range sizes balanced.
    hash_fraction = hash_to_fraction(xxhash64("key"))
    sampled_keys = sort_array(collect_set("key"))
    bounds = F.filter(sampled_keys, lambda _, index: index % 16 == 15)
    return sorted(
        {
            *keys_df.where(hash_fraction < 16 * num_ranges / row_count)
            .agg(bounds)
            .first()[0],
            max_key,
        }
    )
