"""A logistic sentence classifier trained on bags of sentences through a leaky noisy-or.

A sentence that contains cues is toxic with probability ``sigmoid(bias + their weights)``; one
without cues never is. A document is non-toxic only if all its sentences are and the leak, which
models all causes that no cue covers, is inactive. Length alone therefore never raises the score.

A cue that also has benign uses appears by chance in any sufficiently long text. The bias therefore
decreases with the log of the bag's sentence count, by a ``dilution`` learned with the weights.
It is capped at 1, as chance matches grow at most linearly with text length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_STEPS, _STEP_SIZE = 400, 0.2

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99

# A sentence whose cues have zero weight should have a near-zero probability.
_BIAS = -10.0

_PAGE_SENTENCES = 30
_DOUBT_COST, _LEAK_PRIOR = 0.5, 0.01


class SentenceBags(NamedTuple):
    """Sparse mapping of cue occurrences to sentences, and of those sentences to bags.

    ``sizes`` counts all the sentences of each bag, with or without cues.
    """

    cues: np.ndarray
    sentence_nos: np.ndarray
    bag_nos: np.ndarray
    sizes: np.ndarray

    @property
    def log_sizes(self) -> np.ndarray:
        """For each sentence, ``log1p`` of its bag's size in pages of `_PAGE_SENTENCES` sentences."""
        return np.log1p(self.sizes / _PAGE_SENTENCES)[self.bag_nos]


@dataclass(frozen=True)
class NoisyOr:
    """Model parameters: a non-negative weight per cue, the dilution, and the leak logit."""

    weights: np.ndarray
    dilution: float
    leak: float

    def hazards(self, bags: SentenceBags) -> tuple[np.ndarray, np.ndarray]:
        """Return ``-log(1 - p)`` per sentence and per bag. Hazards are additive under noisy-or."""
        logits = _BIAS + np.bincount(
            bags.sentence_nos, self.weights[bags.cues], len(bags.bag_nos)
        )
        sentence_hazards = np.logaddexp(0, logits - self.dilution * bags.log_sizes)
        bag_hazards = np.bincount(bags.bag_nos, sentence_hazards, len(bags.sizes))
        return sentence_hazards, bag_hazards + np.logaddexp(0, self.leak)


def probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard, ``-log(1 - p)``, to the probability ``p``."""
    return -np.expm1(-hazard)


def fit_noisy_or(bags: SentenceBags, labels: np.ndarray, priors: np.ndarray) -> NoisyOr:
    """Fit the model by minimizing bag-level log loss with projected Adam.

    Sentences are unlabelled. One toxic sentence explains away the others in its bag, so a cue that
    only co-occurs with others could get no weight. Each cue therefore also gets a one-sentence
    pseudo-observation, toxic with its probability in ``priors``, and low-prior cues incur an L1
    penalty on their weight. A pseudo-bag without cues keeps the leak finite.
    """
    params = np.append(np.full(len(priors), -_BIAS / 2), [0.0, -3.0])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        sentence_hazards, bag_hazards = NoisyOr(params[:-2], *params[-2:]).hazards(bags)
        bag_grad = 1 - labels / probability(bag_hazards)
        sentence_grad = bag_grad[bags.bag_nos] * probability(sentence_hazards)
        weight_grad = np.bincount(
            bags.cues, sentence_grad[bags.sentence_nos], len(priors)
        )
        prior_grad = _sigmoid(_BIAS + params[:-2]) - priors + _DOUBT_COST * (1 - priors)
        leak_grad = (bag_grad.sum() + 1) * _sigmoid(params[-1]) - _LEAK_PRIOR
        dilution_grad = _DOUBT_COST * params[-2] - sentence_grad @ bags.log_sizes
        gradient = np.append(weight_grad + prior_grad, [dilution_grad, leak_grad])

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        direction = first_moment / (1 - _MOMENTUM**step)
        params -= (
            _STEP_SIZE
            * direction
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8)
        )
        params[:-2], params[-2] = params[:-2].clip(0), params[-2].clip(0, 1)
    return NoisyOr(params[:-2], *params[-2:].tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return probability(np.logaddexp(0, logits))
