"""Column expressions for normalising address components to a standard postal format."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_empty, normalise_whitespace

# Standard postal abbreviations.
STREET_TYPES = {
    "ALLEY": "ALY",
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "LOOP": "LOOP",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "WAY": "WAY",
}
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}
NUMBERED_UNITS = {
    "#": "#",
    "APARTMENT": "APT",
    "BUILDING": "BLDG",
    "FLOOR": "FL",
    "ROOM": "RM",
    "SUITE": "STE",
    "UNIT": "UNIT",
}
NAMED_UNITS = {
    "BASEMENT": "BSMT",
    "FRONT": "FRNT",
    "LOWER FLOOR": "LOWR",
    "REAR": "REAR",
    "UPPER FLOOR": "UPPR",
}


def _build_abbreviation_map(abbreviations: Mapping[str, str]) -> dict[str, str]:
    return {**abbreviations, **{abbr: abbr for abbr in abbreviations.values()}}


def _build_alternation(abbreviations: Mapping[str, str]) -> str:
    return "|".join(_build_abbreviation_map(abbreviations))


def _abbreviate(word: Column, abbreviations: Mapping[str, str]) -> Column:
    """Look up the abbreviation for a full or already abbreviated word; null if not found."""
    pairs = ",".join(
        f"{full}:{abbr}"
        for full, abbr in _build_abbreviation_map(abbreviations).items()
    )
    return F.try_element_at(F.str_to_map(F.lit(pairs)), word)


_UNIT_PATTERN = rf"({_build_alternation(NUMBERED_UNITS)})(?: ?# ?| |(?<=#)|(?=\d))([A-Z]?-?\d[A-Z\d-]*|[A-Z])"
_STREET_PATTERN = (
    rf"^(\d\S* )?(?:({_build_alternation(DIRECTIONS)}) )?(.+?) ({_build_alternation(STREET_TYPES)})"
    rf"(?: ({_build_alternation(DIRECTIONS)}))?$"
)


def normalise_postal_text(text: Column | str) -> Column:
    """Uppercase text, remove full stops and commas, and collapse whitespace; null becomes ''."""
    return F.upper(normalise_whitespace(F.translate(coalesce_empty(text), ",.", " ")))


def normalise_street(line: Column) -> Column:
    """Strip the unit and abbreviate the street type and directions, preserving the street name.

    Expects the output of `normalise_postal_text`.
    """
    street = F.regexp_replace(line, rf" {_UNIT_PATTERN}$", "")
    street = F.regexp_replace(street, r"^(?:P ?O|POST OFFICE) BOX ", "PO BOX ")

    def format_street(parts: Column) -> Column:
        return F.concat_ws(
            " ",
            F.nullif(F.trim(parts[0]), F.lit("")),
            _abbreviate(F.get(parts, 1), DIRECTIONS),
            F.get(parts, 2),
            _abbreviate(F.get(parts, 3), STREET_TYPES),
            _abbreviate(F.get(parts, 4), DIRECTIONS),
        )

    return format_street(
        F.split(F.regexp_replace(street, _STREET_PATTERN, "$1\t$2\t$3\t$4\t$5"), "\t")
    )


def extract_unit(line: Column, *, whole_line: bool) -> Column:
    """Extract the unit (e.g. flat or suite) from `normalise_postal_text` output; null if absent.

    The unit must match the entire line if `whole_line` is set, or the end of the line otherwise.
    """
    pattern = rf"^{_UNIT_PATTERN}$" if whole_line else rf" {_UNIT_PATTERN}$"
    unit_type = _abbreviate(F.regexp_extract(line, pattern, 1), NUMBERED_UNITS)
    numbered_unit = F.concat(unit_type, F.lit(" "), F.regexp_extract(line, pattern, 2))
    return (
        F.coalesce(numbered_unit, _abbreviate(line, NAMED_UNITS))
        if whole_line
        else numbered_unit
    )


def normalise_zip_code(zip_code: Column) -> Column:
    """Format a ZIP code from `normalise_postal_text` as 12345 or 12345-6789; null if invalid."""
    pattern = r"^(\d{5})(?:[- ]?(\d{4}))?$"
    formatted = F.rtrim(F.regexp_replace(zip_code, pattern, "$1-$2"), F.lit("-"))
    return F.when(zip_code.rlike(pattern) & ~zip_code.startswith("00000"), formatted)
