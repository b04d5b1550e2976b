"""Site parameters: the client, plant and planner that a run is scoped to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

CLIENT_PARAMETER = "ERP_CLIENT"


class MissingParameterError(ValueError):
    """Raised when a run cannot start because a parameter is missing, empty or ambiguous."""


@dataclass(frozen=True)
class Scope:
    """The ERP client, plant and planner whose documents a run handles. None of them may be blank."""

    client: str
    plant: str
    planner: str

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_non_blank(name, value)


def require_non_blank(name: str, value: str | None) -> str:
    """Return ``value``, or raise if it is missing or blank, since a blank code would silently match no rows."""
    if value is None or not value.strip():
        raise MissingParameterError(f"parameter {name!r} is missing or empty")
    return value


def lookup_parameter(parameters_df: DataFrame, name: str) -> str:
    """Look up the unique value of ``name`` in a table with columns ``name`` and ``value``.

    The value is returned as a constant so that filters on it can be pushed down to the scans.
    """
    min_value, max_value = (
        parameters_df.filter(col("name") == name)
        .agg(F.min("value"), F.max("value"))
        .first()
    )
    if min_value != max_value:
        raise MissingParameterError(f"parameter {name!r} has several values")
    return require_non_blank(name, min_value)


LIVE_SCOPE = Scope(client="500", plant="1031", planner="3AA")
