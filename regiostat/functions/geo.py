"""State lookup from the two-digit prefix of a district id."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen federal states keyed by the first two digits of the district id.
STATE_BY_PREFIX = {
    "01": "Schleswig-Holstein",
    "02": "Hamburg",
    "03": "Niedersachsen",
    "04": "Bremen",
    "05": "Nordrhein-Westfalen",
    "06": "Hessen",
    "07": "Rheinland-Pfalz",
    "08": "Baden-Württemberg",
    "09": "Bayern",
    "10": "Saarland",
    "11": "Berlin",
    "12": "Brandenburg",
    "13": "Mecklenburg-Vorpommern",
    "14": "Sachsen",
    "15": "Sachsen-Anhalt",
    "16": "Thüringen",
}


def state_from_id(text_id: Column | str, lookup: dict[str, str] = STATE_BY_PREFIX) -> Column:
    """State of a district from the first two characters of its *text* id.

    Look up before casting the id to an integer, or '01001' would have prefix '10'.
    Unknown prefixes give NULL.
    """
    c = F.col(text_id) if isinstance(text_id, str) else text_id
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(lookup.items())])
    return F.try_element_at(mapping, F.substring(c, 1, 2))
