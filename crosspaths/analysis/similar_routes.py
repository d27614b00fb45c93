"""Find pairs of phones with similar routes using MinHash LSH and exact verification.

A route is the set of a phone's stops, each a (station, hour) pair. Routes are kept as one row per
stop throughout, so even a device with billions of rows is never collected into a single partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crosspaths.functions.times import hour_number
from crosspaths.operators.events import drop_null_ids, drop_null_timestamps
from crosspaths.operators.joins import join_on
from crosspaths.operators.skew import find_hot_keys, deduplicate_hot_keys
from crosspaths.session import shuffle_partitions
from crosspaths.sources.scratch import materialize

_STOP_KEYS = ["station_id", "hour_no"]

# Probability of missing a pair exactly at the threshold; it is much lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 0.01
_BANDS_PER_PASS = 7
_ROUTES_PER_BLOCK = 256


def approx_similar_routes(
    events: DataFrame,
    min_similarity: float = 0.6,
    min_stops: int = 10,
    band_length: int = 4,
) -> DataFrame:
    """Return ``(person_a, person_b, similarity)`` for routes meeting a Jaccard threshold.

    Similarities are exact and there are no false positives; about 1% of borderline pairs are
    missed. Identical routes are deduplicated for the search, then matches are expanded to phones.

    Routes become candidates when all ``band_length`` min-hashes of a band match. Longer bands
    filter out more unrelated phones that share a few hours at a hub, which helps in a large
    population. The number of bands grows with their length to keep the false negative rate fixed.
    """
    stops = materialize(_get_distinct_stops(events), "stops")
    phones = materialize(_group_phones_by_route(stops, min_stops), "phones")
    routes = phones.filter(col("person_id") == col("route")).select("route", "n_stops")
    route_stops = join_on(
        stops.withColumnRenamed("person_id", "route"), routes, ["route"]
    )

    buckets = materialize(
        _compute_lsh_buckets(route_stops, band_length, min_similarity), "buckets"
    )
    candidates = materialize(
        _find_candidate_pairs(buckets, min_similarity), "candidates"
    )
    matches = _compute_jaccard_similarities(candidates, stops).filter(
        col("similarity") >= min_similarity
    )

    shared_routes = (
        phones.filter(col("person_id") != col("route")).select("route").distinct()
    )
    pairs = matches.union(shared_routes.select("route", "route", lit(1.0)))
    route_members = phones.select("route", "person_id")
    pairs = join_on(pairs, route_members, ["route"]).repartition(
        shuffle_partitions(events)
    )
    return (
        join_on(pairs, route_members.toDF("other", "other_id"), ["other"])
        .filter((col("route") != col("other")) | (col("person_id") < col("other_id")))
        .select(
            least("person_id", "other_id").alias("person_a"),
            greatest("person_id", "other_id").alias("person_b"),
            "similarity",
        )
    )


def _get_distinct_stops(events: DataFrame) -> DataFrame:
    """Return distinct stops, clustered by phone for map-side aggregation of signatures."""
    hot_keys = find_hot_keys(events)
    stops = drop_null_timestamps(drop_null_ids(events)).select(
        "person_id", "station_id", hour_number(col("ts")).alias("hour_no")
    )
    salt = (
        lit(0)
        if hot_keys.people is None
        else when(hot_keys.people.rows, F.hash(*_STOP_KEYS))
    )
    return (
        deduplicate_hot_keys(stops, hot_keys.people)
        .withColumn("shard", F.hash("person_id", salt))
        .repartition("shard")
        .distinct()
        .sortWithinPartitions("person_id")
        .drop("shard")
    )


def _hash_stop(seed: Column | int) -> Column:
    return xxhash64(lit(seed), *_STOP_KEYS)


def _group_phones_by_route(stops: DataFrame, min_stops: int) -> DataFrame:
    """Give phones with at least ``min_stops`` a ``route``: the smallest id with the same stops."""
    fingerprint_cols = ["n_stops", "high_bits", "low_bits"]
    phones = (
        stops.groupBy("person_id")
        .agg(count("*"), bit_xor(_hash_stop(0)), bit_xor(_hash_stop(1)))
        .toDF("person_id", *fingerprint_cols)
        .filter(col("n_stops") >= min_stops)
    )
    route_ids = phones.groupBy(*fingerprint_cols).agg(F.min("person_id").alias("route"))
    return join_on(phones, route_ids, fingerprint_cols).select(
        "person_id", "route", "n_stops"
    )


def _compute_lsh_buckets(
    route_stops: DataFrame, band_length: int, min_similarity: float
) -> DataFrame:
    """Compute one LSH ``bucket`` for each band of each route's MinHash signature."""
    band_miss_rate = max(1 - min_similarity**band_length, _FALSE_NEGATIVE_RATE)
    n_passes = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(band_miss_rate) / _BANDS_PER_PASS
    )

    def hash_band(band_index: int) -> Column:
        hash_seeds = range(band_index * band_length, (band_index + 1) * band_length)
        return xxhash64(*(F.min(xxhash64(lit(seed), "stop")) for seed in hash_seeds))

    return (
        route_stops.withColumn("pass_no", explode(lit(list(range(n_passes)))))
        .withColumn("stop", _hash_stop(col("pass_no")))
        .groupBy("route", "n_stops", "pass_no")
        .agg(array(*map(hash_band, range(_BANDS_PER_PASS))).alias("buckets"))
        .select("route", "n_stops", explode("buckets").alias("bucket"))
    )


def _find_candidate_pairs(buckets: DataFrame, min_similarity: float) -> DataFrame:
    """Pair routes of compatible size within each bucket, salting large buckets to limit skew."""
    shared_buckets = (
        buckets.groupBy("bucket")
        .count()
        .filter(col("count") > 1)
        .select("bucket", ceil(col("count") / _ROUTES_PER_BLOCK).alias("n_blocks"))
    )
    members = join_on(
        buckets, materialize(shared_buckets, "shared-buckets"), ["bucket"]
    )
    salted_routes = members.withColumn(
        "block", pmod(xxhash64("route"), col("n_blocks"))
    )
    replicated_routes = members.select(
        "bucket",
        col("route").alias("other"),
        col("n_stops").alias("n_other_stops"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("block"),
    )
    size_ratio = least("n_stops", "n_other_stops") / greatest(
        "n_stops", "n_other_stops"
    )
    join_condition = (col("route") < col("other")) & (size_ratio >= min_similarity)
    return (
        join_on(
            salted_routes,
            replicated_routes,
            ["bucket", "block"],
            "inner",
            join_condition,
        )
        .select(
            "route", "other", (col("n_stops") + col("n_other_stops")).alias("n_both")
        )
        .distinct()
    )


def _compute_jaccard_similarities(candidates: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each candidate pair's exact Jaccard similarity as ``(route, other, similarity)``."""
    candidate_stops = join_on(
        candidates, stops.withColumnRenamed("person_id", "route"), ["route"]
    )
    return (
        join_on(
            candidate_stops,
            stops.withColumnRenamed("person_id", "other"),
            ["other", *_STOP_KEYS],
        )
        .groupBy("route", "other", "n_both")
        .agg((count("*") / (col("n_both") - count("*"))).alias("similarity"))
        .drop("n_both")
    )
