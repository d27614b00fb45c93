"""Draw bounded samples of texts with labels in [0, 1] and find their discriminative stems."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    rint,
    substring,
    xxhash64,
)

from crosspaths.llm.batches import map_blocks, lengths_to_offsets
from crosspaths.llm.columns import uniform
from crosspaths.llm.toxicity.stems import (
    PREFIX_LENGTHS,
    TextFeatures,
    FeatureMatches,
    StemmedTexts,
)
from crosspaths.sources.scratch import materialize_with_metrics

# Expanding every word into all its stems takes on the order of 100 times the memory of the text.
_BLOCK_BYTES = 1 << 20

# Quantization step. Sums of its multiples are exact, so they do not depend on task order.
_UNIT = 2.0**-20

# Thresholds for a discriminative stem: its total strength across toxic texts, and its lift (mean
# strength in toxic texts divided by mean strength in clean texts).
MIN_STRENGTH, _MIN_LIFT = 1.5, 20.0

_Values = TypeVar("_Values", Column, np.ndarray)


class Evidence(NamedTuple):
    """Feature matches for a sample, with each text's label, weight and holdout flag."""

    hits: FeatureMatches
    labels: np.ndarray
    weights: np.ndarray
    is_witness: np.ndarray


@dataclass(frozen=True)
class Sample:
    """Deduplicated ``texts(text, label, weight, is_witness)`` with soft counts for each class.

    ``weight`` is the inverse sampling rate. ``is_witness`` marks a hash-based 20% holdout set.
    """

    texts: DataFrame
    n_toxic: float
    n_clean: float

    @classmethod
    def draw(
        cls,
        texts_df: DataFrame,
        labels_df: DataFrame,
        join_key: str,
        max_per_class: int,
    ) -> Sample:
        """Draw a stratified sample of up to ``max_per_class`` texts per class (toxic: label >= 0.5).

        ``labels_df(join_key, label)`` is joined to ``texts_df``. Sampling is by hash of the key.
        """
        is_toxic = col("label") >= 0.5
        class_counts = dict(labels_df.groupBy(is_toxic).count().collect())
        class_samples = []
        for toxic in (True, False):
            weight = max(class_counts.get(toxic, 0) / max_per_class, 1.0)
            class_samples.append(
                labels_df.filter((is_toxic == toxic) & (uniform(join_key) * weight < 1))
                .distinct()
                .orderBy(uniform(join_key), join_key, "label")
                .limit(max_per_class)
                .withColumn("weight", lit(weight))
            )
        sampled_df = (
            texts_df.join(
                broadcast(class_samples[0].unionByName(class_samples[1])), join_key
            )
            .groupBy("text")
            .agg(avg("label").alias("label"), F.max("weight").alias("weight"))
            .withColumn("label", rint(col("label") / _UNIT) * _UNIT)
            .withColumn("is_witness", xxhash64("text") % 5 == 0)
        )
        materialized_df, metrics = materialize_with_metrics(
            sampled_df,
            "text-sample",
            n=count("*"),
            n_toxic=coalesce(F.sum("label"), lit(0.0)),
        )
        return cls(
            materialized_df, metrics["n_toxic"], metrics["n"] - metrics["n_toxic"]
        )

    def is_telling(self, toxic_strength: _Values, clean_strength: _Values) -> _Values:
        """Return whether a stem meets the strength and lift thresholds to be discriminative."""
        return (toxic_strength >= MIN_STRENGTH) & (
            self._lift(toxic_strength, clean_strength) >= _MIN_LIFT
        )

    def telling_stems(self) -> list[str]:
        """Return all stems that are discriminative for toxicity, best first.

        Among stems that share a prefix and always co-occur, only the most specific is kept. The
        strengths in one text sum to at most 700 regardless of its length, so the sample size
        bounds the number of stems.
        """

        def sum_stem_strengths(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = StemmedTexts(batch["text"])
            matches = texts.hits()
            label = batch["label"].to_numpy()[matches.text_no]
            toxic_units, clean_units = (
                np.bincount(
                    matches.cue_no,
                    np.rint(matches.strength * class_prob / _UNIT),
                    len(texts.stems),
                )
                for class_prob in (label, 1 - label)
            )
            columns = [texts.stems, toxic_units * _UNIT, clean_units * _UNIT]
            return pa.record_batch(columns, ["stem", "toxic", "clean"])

        toxic_strength = col("toxic")
        clean_strength = col("clean")
        schema = "stem string, toxic double, clean double"
        scored_stems_df = (
            map_blocks(self.texts, sum_stem_strengths, schema, _BLOCK_BYTES)
            .groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter(self.is_telling(toxic_strength, clean_strength))
            .groupBy(
                substring("stem", 1, PREFIX_LENGTHS[0]), toxic_strength, clean_strength
            )
            .agg(F.max("stem").alias("stem"))
            .select(
                -toxic_strength * log(self._lift(toxic_strength, clean_strength)),
                "stem",
            )
        )
        return [stem for _, stem in sorted(scored_stems_df.collect())]

    def collect(self, features: TextFeatures) -> Evidence:
        """Collect the matches of ``features`` to the driver, with texts indexed in hash order."""

        def find_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
            matches = features.find(StemmedTexts(batch["text"]))
            match_structs = pa.StructArray.from_arrays(
                matches[1:], FeatureMatches._fields[1:]
            )
            offsets = lengths_to_offsets(
                np.bincount(matches.text_no, minlength=len(batch))
            ).astype(np.int32)
            metadata = batch.drop_columns("text")
            return metadata.append_column(
                "hits", pa.ListArray.from_arrays(offsets, match_structs)
            )

        schema = (
            "label double, weight double, is_witness boolean, text_hash long, "
            "hits array<struct<cue_no: long, count: long, strength: double>>"
        )
        hashed_df = self.texts.withColumn("text_hash", xxhash64("text"))
        table = (
            map_blocks(hashed_df, find_matches, schema).toArrow().sort_by("text_hash")
        )
        matches_per_text = table["hits"].combine_chunks()
        columns = [
            pc.list_parent_indices(matches_per_text),
            *matches_per_text.flatten().flatten(),
        ]
        matches = FeatureMatches(*(column.to_numpy() for column in columns))
        metadata = (
            table[name].to_numpy() for name in ("label", "weight", "is_witness")
        )
        return Evidence(matches, *metadata)

    def _lift(self, toxic_strength: _Values, clean_strength: _Values) -> _Values:
        return (toxic_strength / (self.n_toxic + 1)) / (
            (clean_strength + 0.25) / (self.n_clean + 1)
        )
