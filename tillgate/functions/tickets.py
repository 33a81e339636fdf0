"""Derive ticket types from ticket names, as the feed has no separate type field."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillgate.functions import ColumnOrName
from tillgate.functions.text import contains_ci
from tillgate.settings import OTHER_TICKET_TYPE, TICKET_TYPES


def ticket_type(name: ColumnOrName = "nomenklature_name") -> Column:
    """Return 'full' for a day ticket, 'season' for a pass and 'hours' for other or null names."""
    matches = (
        when(contains_ci(name, keyword), label)
        for keyword, label in TICKET_TYPES.items()
    )
    return coalesce(*matches, lit(OTHER_TICKET_TYPE))


def is_season_pass(name: ColumnOrName = "nomenklature_name") -> Column:
    return ticket_type(name) == "season"
