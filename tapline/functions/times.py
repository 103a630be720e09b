"""Times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"


def minute_epoch(text: str) -> Column:
    """Epoch seconds (UTC) of a text ``Y-M-D h:m``, padded or not; null if it is no real date and time, such as one with minute 60."""
    return F.when(F.col(text).rlike(_MINUTE), F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit("y-M-d H:m X")).cast("long"))
