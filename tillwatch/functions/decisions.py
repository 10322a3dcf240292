"""Convert fraud probabilities to predictions, and predictions to confusion matrix outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision thresholds for batch jobs, analyst-facing output and the recall-oriented model.
DEFAULT_THRESHOLD = 0.5
ANALYST_THRESHOLD = 0.70
RECALL_THRESHOLD = 0.30


def is_labelled(label: Column) -> Column:
    """Return whether the label is a known class (0 or 1)."""
    return label.isin(0, 1)


def apply_threshold(probability: Column, threshold: float | Column) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null if the probability is null."""
    return (probability >= threshold).cast("int")


def decision_text(prediction: Column) -> Column:
    """Map a prediction to the text shown to analysts."""
    return F.when(prediction == 1, "FRAUDE").when(prediction == 0, "OK")


def verdict(label: Column, prediction: Column) -> Column:
    """Return ``TP``, ``FP``, ``FN`` or ``TN`` with fraud as the positive class; null if either input is unknown."""
    return (
        F.when((label == 1) & (prediction == 1), "TP")
        .when((label == 0) & (prediction == 1), "FP")
        .when((label == 1) & (prediction == 0), "FN")
        .when((label == 0) & (prediction == 0), "TN")
    )
