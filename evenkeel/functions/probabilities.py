"""Column expressions for arrays of per-class scores and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to each prior to avoid division by zero. Also used as the prior of a class with no training rows.
PRIOR_FLOOR = 1e-12
# Probabilities are clipped to this minimum before taking the logarithm.
PROBABILITY_FLOOR = 1e-15


def first_argmax(scores: Column) -> Column:
    """Return the zero-based index of the maximum element, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def normalize(scores: Column) -> Column:
    """Rescale the elements to sum to 1."""
    return F.aggregate(
        scores,
        F.lit(0.0),
        lambda acc, score: acc + score,
        lambda total: F.transform(scores, lambda score: F.try_divide(score, total)),
    )


def softmax(margins: Column) -> Column:
    """Convert raw margins to class probabilities, subtracting the maximum to avoid overflow."""
    return normalize(
        F.transform(margins, lambda margin: F.exp(margin - F.array_max(margins)))
    )


def is_valid_probability_array(probabilities: Column, n_classes: int) -> Column:
    """Check that an array has one value in [0, 1] per class and is not all zeros. Never returns null."""
    in_range = F.forall(
        probabilities, lambda probability: probability.between(0.0, 1.0)
    )
    is_valid = (
        (F.size(probabilities) == n_classes)
        & in_range
        & (F.array_max(probabilities) > 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def divide_by_priors(probabilities: Column, priors: Sequence[float]) -> Column:
    """Divide each probability by its class prior to correct a model's bias toward majority classes."""
    if not priors:
        raise ValueError(
            "Adjusting for priors needs training labels, but none were given."
        )
    divisors = F.lit([prior + PRIOR_FLOOR for prior in priors])
    return F.zip_with(
        probabilities, divisors, lambda probability, divisor: probability / divisor
    )
