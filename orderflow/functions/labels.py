"""Label rows by the conditions they match. Null conditions are treated as non-matching."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(default)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in input order."""
    return concat(
        *[
            when(condition, array(lit(label))).otherwise(array())
            for label, condition in conditions.items()
        ]
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))
