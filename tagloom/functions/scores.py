"""Column expressions for computing, labelling, rounding and formatting scores and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
POSITIVE_THRESHOLD = 0.5


def sentiment_of(score: Column) -> Column:
    """Label a score positive if it is at least 0.5, else negative. Null and NaN map to null."""
    return F.when(score < POSITIVE_THRESHOLD, NEGATIVE).when(
        (score >= POSITIVE_THRESHOLD) & ~F.isnan(score), POSITIVE
    )


def round_score(probability: Column, decimals: int = 8) -> Column:
    """Round half to even to the given number of decimal places."""
    return F.bround(probability.cast("double"), decimals)


def argmax(probabilities: Column) -> Column:
    """Return the zero-based index of the first maximum, or null if any value is null or NaN."""
    max_value = F.array_max(probabilities)
    is_valid = F.forall(probabilities, lambda value: value.isNotNull()) & ~F.isnan(
        max_value
    )
    return F.when(is_valid, F.array_position(probabilities, max_value) - 1).cast("int")


def format_percent_line(tag_name: Column, probability: Column) -> Column:
    """Format a line such as ``boots: 3.12%``, rounding half to even, regardless of locale."""
    percent = F.call_function("format_number", probability * 100, F.lit("0.00"))
    return F.concat(tag_name, F.lit(": "), percent, F.lit("%"))


def format_sentiment_line(doc_id: Column, sentiment: Column) -> Column:
    """Format a line such as ``Document:1 = positive``."""
    return F.concat(F.lit("Document:"), doc_id, F.lit(" = "), sentiment)
