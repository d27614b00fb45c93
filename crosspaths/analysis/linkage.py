"""Record linkage for variants of the same phone id across sources.

Tracing matches ids exactly, so it misses a case listed as ``0123`` but logged as ``+123``.
"""

from __future__ import annotations

from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    lit,
    ltrim,
    struct,
    substring_index,
    translate,
    when,
)

from crosspaths.operators.events import drop_null_person_ids
from crosspaths.operators.joins import lookup, salted_lookup
from crosspaths.sources.scratch import materialize

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def normalize_person_id(person_id: Column) -> Column:
    """Normalize an id for matching.

    Strips any ``;`` suffix, surrounding whitespace and leading ``+`` and ``0`` characters,
    converts full-width digits to ASCII, and uppercases ASCII letters.
    """
    trimmed_id = btrim(substring_index(person_id, ";", 1), lit(whitespace))
    translated_id = translate(
        trimmed_id, _FULL_WIDTH_DIGITS + ascii_lowercase, digits + ascii_uppercase
    )
    return ltrim(translated_id, lit("+0"))


def build_id_mapping(
    events: DataFrame, seeds: DataFrame, *other_sources: DataFrame
) -> DataFrame:
    """Return ``(person_id, main_id, n_log_rows, missed_case)`` for every id in any source.

    Ids with the same non-empty normalized form belong to one phone. Its canonical id, ``main_id``,
    is the variant with the most log rows, with ties broken by the smallest id. ``missed_case``
    flags an id that is not in the case list although another variant of the same phone is.
    """
    source_ids = [
        events.select("person_id", lit(True).alias("in_log")),
        seeds.select("person_id", lit(True).alias("is_listed")),
        *(source.select("person_id") for source in other_sources),
    ]
    normalized_id = normalize_person_id(col("person_id"))
    phone_key = struct(
        normalized_id.alias("plain"),
        when(normalized_id == "", col("person_id")).alias("odd_id"),
    )
    id_variants = materialize(
        drop_null_person_ids(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_ids)
        )
        .groupBy("person_id")
        .agg(
            count("in_log").alias("n_log_rows"),
            (count("is_listed") > 0).alias("is_listed"),
        )
        .withColumn("phone", phone_key),
        "spellings",
    )
    canonical_ids = id_variants.groupBy("phone").agg(
        F.min(struct(-col("n_log_rows"), "person_id"))["person_id"].alias("main_id"),
        bool_or("is_listed").alias("is_case"),
    )
    missed_case = (col("is_case") & ~col("is_listed")).alias("missed_case")
    id_mapping = salted_lookup(id_variants, canonical_ids, ["phone"], col("person_id"))
    return id_mapping.select("person_id", "main_id", "n_log_rows", missed_case)


def apply_id_mapping(id_mapping: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Replace ``person_id`` with its canonical id in each table, leaving other columns unchanged."""
    changed_ids = id_mapping.filter(col("person_id") != col("main_id"))
    replacements = materialize(changed_ids.select("person_id", "main_id"), "renames")
    return [
        lookup(df, replacements, "person_id", "left")
        .withColumn("person_id", coalesce("main_id", "person_id"))
        .select(df.columns)
        for df in tables
    ]
