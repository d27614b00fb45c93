"""Predict infection risk for every phone with a model trained on screening results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    rint,
)

from crosspaths.analysis.screening import (
    filter_conclusive_tests,
    get_outcome_per_person,
)
from crosspaths.functions.times import DAY
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import Coverage, boundary_events
from crosspaths.operators.events import TIMELINE_KEYS, of_non_cases, with_exposed_flag
from crosspaths.operators.stays import PAIRED, repaired_stays
from crosspaths.sources.scratch import materialize_with_metrics

FEATURES = [
    "n_events",
    "n_stations",
    "n_case_stations",
    "n_exposed_stays",
    "exposure_seconds",
    "case_seconds",
    "recent_seconds",
]

_RECENT_HALF_LIFE = 3 * DAY

# The exposure features are correlated, so L2 regularization keeps the weights small and balanced.
_RIDGE_PENALTY = 0.03


@dataclass(frozen=True)
class RiskScores:
    """Scores ``(person_id, trained, risk)`` for all non-cases, plus the held-out outcomes."""

    scores: DataFrame
    later_outcomes: DataFrame

    def evaluate(self) -> dict[str, float | None]:
        """Compute ROC AUC for people tested later and not trained on, if both classes occur."""
        held_out, counts = materialize_with_metrics(
            self.scores.filter(~col("trained"))
            .join(self.later_outcomes, "person_id")
            .select("risk", col("positive").cast("double").alias("label")),
            "held-out",
            n_positive=count_if(col("label") == 1),
            n_negative=count_if(col("label") == 0),
        )
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        return {
            **counts,
            "auc": evaluator.evaluate(held_out) if all(counts.values()) else None,
        }


def build_exposure_features(
    events: DataFrame, seeds: DataFrame, as_of_ts: int
) -> DataFrame:
    """Compute the ``FEATURES`` columns for every non-case phone in the event log.

    Stays are paired by event type here. Under the tracing rules, one missing exit marks all later
    visitors as exposed, which is conservative for a contact list but too noisy for a model.
    """
    cases = CaseScan.of(events, seeds)
    hot_keys = cases.hot

    def get_paired_stays(df: DataFrame) -> DataFrame:
        return repaired_stays(df, hot_keys).filter(col("status") == PAIRED)

    coverage = Coverage.of_events(
        boundary_events(get_paired_stays(cases.events)), hot_keys, with_lengths=True
    )
    age = greatest(as_of_ts - col("first_ts").cast("double"), lit(0.0))
    decayed_exposure = col("exposure_seconds") * F.pow(0.5, age / _RECENT_HALF_LIFE)
    exposure = (
        coverage.exposure_lengths(get_paired_stays(cases.events_nearby(events)))
        .groupBy("person_id")
        .agg(
            count("*").alias("n_exposed_stays"),
            F.sum(col("exposure_seconds").cast("double")).alias("exposure_seconds"),
            F.sum(col("case_seconds").cast("double")).alias("case_seconds"),
            F.sum(rint(decayed_exposure)).alias("recent_seconds"),
        )
    )
    visits = events.groupBy(*TIMELINE_KEYS).count()
    movement = (
        with_exposed_flag(visits, cases.stations, hot_keys)
        .groupBy("person_id")
        .agg(
            F.sum("count").alias("n_events"),
            count("*").alias("n_stations"),
            count_if("exposed").alias("n_case_stations"),
        )
    )
    return of_non_cases(
        movement.join(exposure, "person_id", "left"), seeds, hot_keys
    ).fillna(0)


def score_infection_risk(
    events: DataFrame, seeds: DataFrame, tests: DataFrame, train_before_ts: int
) -> RiskScores:
    """Fit a logistic regression to the tests taken before ``train_before_ts`` and score everyone.

    Later tests are held out and do not affect the scores. Unless the training set contains both
    classes, everyone receives the same risk score.
    """
    conclusive_tests = filter_conclusive_tests(tests)
    in_training = col("sampled_ts") < train_before_ts
    person_features, counts = materialize_with_metrics(
        build_exposure_features(events, seeds, train_before_ts).join(
            get_outcome_per_person(conclusive_tests.filter(in_training)),
            "person_id",
            "left",
        ),
        "risk-features",
        n_tested=count("positive"),
        n_positive=count_if("positive"),
    )
    log_features = [log1p(name) for name in FEATURES]
    has_label = col("positive").isNotNull()
    if 0 < counts["n_positive"] < counts["n_tested"]:
        training_data = person_features.filter(has_label).select(
            array_to_vector(array(*log_features)).alias("features"),
            col("positive").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(training_data)
        terms = (
            value * float(weight)
            for value, weight in zip(log_features, model.coefficients)
        )
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        risk = lit((counts["n_positive"] + 1) / (counts["n_tested"] + 2))
    return RiskScores(
        person_features.select(
            "person_id", has_label.alias("trained"), risk.alias("risk")
        ),
        get_outcome_per_person(conclusive_tests.filter(~in_training)),
    )
