"""Unsupervised probabilistic record linkage.

Each record pair is assumed to belong to one latent class, within which comparisons are independent.
Outcome rates are fitted by expectation maximisation (EM), following Fellegi and Sunter, "A
theory for record linkage" (1969). Fitting needs only the pair count for each combination of
outcomes, so its size does not depend on the data volume.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from starload.operators.frames import create_local_df
from starload.operators.joins import lookup_join

# Pseudo-count for the prior rates, so they dominate only when few pairs are observed.
_PRIOR_PAIR_COUNT = 20
_EM_ITERATIONS = 50

# Maps comparison -> outcome -> rate per latent class.
Rates = Mapping[str, Mapping[str, Sequence[float]]]
Outcomes = tuple[str | None, ...]


def with_match_probability(pairs: DataFrame, priors: Rates) -> DataFrame:
    """Add `match_probability` to record pairs that have one outcome column per comparison.

    EM is initialised from `priors`, whose last class represents non-matches. Null outcomes are
    treated as missing and contribute no evidence. `pairs` is read twice.
    """
    comparisons = list(priors)
    counts = {
        tuple(row[:-1]): row[-1] for row in pairs.groupBy(comparisons).count().collect()
    }
    probabilities = create_local_df(
        pairs.sparkSession,
        [
            (*outcomes, float(1 - probs[-1]))
            for outcomes, probs in _fit(counts, priors).items()
        ],
        ", ".join(
            [*(f"{name} string" for name in comparisons), "match_probability double"]
        ),
    )
    return lookup_join(pairs, probabilities, comparisons, null_safe=True)


def _fit(counts: Mapping[Outcomes, int], priors: Rates) -> dict[Outcomes, np.ndarray]:
    """Run EM and return the posterior class probabilities for each combination of outcomes."""
    prior_rates = {
        (name, outcome): np.array(rates)
        for name, outcomes in priors.items()
        for outcome, rates in outcomes.items()
    }
    pseudo_counts = np.ones_like(next(iter(prior_rates.values())))
    rates, class_counts, posteriors = prior_rates, pseudo_counts, {}
    for _ in range(_EM_ITERATIONS):
        outcome_counts = {
            key: _PRIOR_PAIR_COUNT * rate for key, rate in prior_rates.items()
        }
        for outcomes, num_pairs in counts.items():
            keys = [key for key in zip(priors, outcomes) if key in rates]
            likelihood = class_counts * math.prod(rates[key] for key in keys)
            posteriors[outcomes] = likelihood / likelihood.sum()
            for key in keys:
                outcome_counts[key] += num_pairs * posteriors[outcomes]
        class_counts = pseudo_counts + sum(
            counts[key] * posteriors[key] for key in counts
        )
        rates = {
            (name, outcome): count
            / sum(outcome_counts[name, other] for other in priors[name])
            for (name, outcome), count in outcome_counts.items()
        }
    return posteriors
