"""Nested constants for use inside expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_sql(value: Sequence | Mapping, kind: str) -> str:
    """SQL for a list or dict of any size as one literal of the type ``kind``.

    The optimizer parses the JSON once, whereas ``lit`` adds a node to the plan for every element.
    The two characters that SQL would act on are written as JSON escapes.
    """
    text = json.dumps(value).replace("'", "\\u0027").replace("$", "\\u0024")
    return f"from_json(r'{text}', '{kind}')"


def literal_column(value: Sequence | Mapping, kind: str) -> Column:
    """:func:`constant_sql` as a column."""
    return F.expr(literal_sql(value, kind))
