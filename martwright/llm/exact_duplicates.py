"""Exact text deduplication by deterministic block naming (after Karp, Miller and Rosenberg).

Texts are split into fixed-size blocks. The blocks are sorted, and each distinct block is assigned
an integer ID (the ``name`` column). Adjacent IDs are then paired, and the pairs assigned IDs in the
same way, until each text is reduced to one ID. Texts are equal if and only if they end at the same
level with the same ID: unlike digests, IDs cannot collide. Hashes are only used to partition the
blocks for sorting and to distinguish rows that share a ``doc_id``.

Uses only built-in SQL functions. Text is shuffled once, as blocks; later levels shuffle integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.survivors import ROW_KEY, deduplicate_by_group, row_key
from martwright.operators.keyed import HotKeys, join_by_key
from martwright.operators.relational import union_by_name
from martwright.sources.scratch import materialize

BLOCK_SIZE = 2048
# An ID packs the window partition number (``slice``) above the value's rank in that partition.
SLICE_BITS, RANK_BITS = 24, 32
# Fraction of documents sampled to detect hot blocks that would overload a task.
SAMPLE_FRACTION = 0.05

_IDENTITY_COLUMNS = ["depth", "name"]
_PAIR_COLUMNS = ["first_half", "second_half"]


def collapse_white_space(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space, treating null as an empty string."""
    # A single space is not matched, as it would only be replaced by itself.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
    )


def find_exact_duplicates(
    docs: DataFrame,
    text: Column | str = "text",
    note: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each row of ``docs`` to a group of rows with identical ``text``.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the group's smallest ``doc_id``),
    ``group_size`` and ``kept``. If given, ``note`` is evaluated in the same scan and returned as
    the ``note`` column. Null text is treated as empty, and texts may have any length. A null
    ``doc_id`` is kept only if its group has no other ID. Repeated rows are all counted and get the
    same result. Other columns are ignored; empty input gives empty output.
    """
    groups = _group_duplicates(
        docs, text, F.lit("") if note is None else note, block_size
    )
    result = groups.select("doc_id", "keep_id", "group_size", "kept", "note")
    return result.drop("note") if note is None else result


def drop_exact_duplicates(docs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one complete row per group."""
    groups = _group_duplicates(
        docs, collapse_white_space("text"), F.lit(""), block_size
    )
    return deduplicate_by_group(docs, groups, _IDENTITY_COLUMNS)


def _group_duplicates(
    docs: DataFrame, text: Column | str, note: Column, block_size: int
) -> DataFrame:
    columns = [
        *row_key(),
        F.coalesce(text, F.lit("")).cast("binary").alias("bytes"),
        note.alias("note"),
    ]
    sample = docs.sample(SAMPLE_FRACTION, seed=0).select(*columns)
    salts = HotKeys.scan(
        _split_into_blocks(sample, block_size), "block", SAMPLE_FRACTION
    ).salts("block")
    level = first_level = _assign_value_ids(
        _split_into_blocks(docs.select(*columns), block_size), ["block"], salts
    )

    identities_by_depth = []
    [[max_parts]] = level.agg(F.max("parts")).collect()
    for depth in range(((max_parts or 1) - 1).bit_length() + 1):
        if depth:
            level = _assign_value_ids(
                _pair_adjacent_blocks(level.filter("parts > 1")),
                _PAIR_COLUMNS,
                F.col("salts"),
            )
        fully_reduced = level.filter("parts = 1")
        if depth:
            notes = first_level.filter("parts > 1 and place = 0").select(
                *ROW_KEY, "note"
            )
            fully_reduced = join_by_key(
                notes, fully_reduced.select(*ROW_KEY, "name"), ROW_KEY
            )
        identities_by_depth.append(
            fully_reduced.select(*ROW_KEY, "note", F.lit(depth).alias("depth"), "name")
        )

    identities = materialize(union_by_name(identities_by_depth), "identities")
    groups = identities.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = join_by_key(identities, groups, _IDENTITY_COLUMNS, spread_by="doc_id")
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _split_into_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Explode texts into blocks, with the note on the first. Empty text gives one empty block."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(size))
    blocks = F.transform(starts, lambda start: F.substring("bytes", start, size))
    return (
        texts.withColumn("parts", F.size(starts))
        .select(*ROW_KEY, "note", "parts", F.posexplode(blocks).alias("place", "block"))
        .withColumn("note", F.when(F.col("place") == 0, F.col("note")))
    )


def _pair_adjacent_blocks(level: DataFrame) -> DataFrame:
    """Group adjacent block IDs into pairs. A pair is a hot key only if both of its halves are."""
    halves = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))).alias(column_name)
        for parity, column_name in enumerate(_PAIR_COLUMNS)
    )
    pair_index = F.shiftright("place", 1)
    num_pairs = F.shiftright(F.col("parts") + 1, 1)
    return level.groupBy(
        *ROW_KEY, pair_index.alias("place"), num_pairs.alias("parts")
    ).agg(*halves, F.min("salts").alias("salts"))


def _assign_value_ids(rows: DataFrame, value: list[str], salts: Column) -> DataFrame:
    """Replace the ``value`` columns with ``name``, an integer ID for each distinct value.

    A hot value is salted across ``salts`` window partitions, so it initially gets several IDs.
    One copy of the value is retained per ID and used to map them all to the smallest.
    """
    salt = F.pmod(F.xxhash64(*ROW_KEY, "place"), F.col("salts"))
    salted = rows.withColumn("salts", salts).withColumn(
        "slice", F.pmod(F.xxhash64(*value, salt), F.lit(1 << SLICE_BITS))
    )
    window = Window.partitionBy("slice").orderBy(*value)
    is_representative = (F.col("salts") > 1) & (
        F.row_number().over(window) == F.rank().over(window)
    )
    ranked = salted.withColumns(
        {
            "name": F.shiftleft("slice", RANK_BITS) + F.dense_rank().over(window),
            "witness": F.when(is_representative, F.struct(*value)),
        }
    )
    ranked = materialize(ranked.drop("slice", *value), "names")

    canonical_id = F.min("name").over(Window.partitionBy("witness"))
    id_mapping = ranked.filter(F.isnotnull("witness")).select(
        "name", canonical_id.alias("least")
    )
    joined = join_by_key(
        ranked.drop("witness"), materialize(id_mapping, "synonyms"), "name", "left"
    )
    return joined.withColumn("name", F.coalesce("least", "name")).drop("least")
