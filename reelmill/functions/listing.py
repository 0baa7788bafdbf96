"""Grammar and parsing expressions for listing lines.

A series has the form ``"Title" (2001)  2001-????`` and an episode ``"Title" (2001) {Name (#1.10)}  2003``.

Regex matching dominates the cost of parsing, so the full line is matched only once, to extract the title. The other
fields are extracted from the short *tail* after the title, whose format that match has already validated.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Prefixes of the header and separator lines in a listing.
NOISE_PREFIXES = ("CRC", "Copyright", "http", "MOVIES LIST", "=", "-")

# Line format: title, release year, optional text in braces, trailing year. Inside the braces: episode title, number.
ENTRY_PATTERN = r'"(.+?)"\s+\(([0-9]{4})\)(?:\s+\{(.+)\})?\s+([0-9]{4}(?:-\?{4})?)'
EPISODE_PATTERN = r"(.+?)\s+\(#([0-9]+\.[0-9]+)\)"
TRAILING_YEAR_PATTERN = r"\s[0-9]{4}(?:-\?{4})?\z"


def _to_java_regex(pattern: str) -> str:
    r"""Convert a pattern to a Java regex in which ``\s`` matches ``WHITE_SPACE`` and the dot matches any character."""
    return "(?s)" + pattern.replace(r"\s", r"[\p{IsWhite_Space}\x1C-\x1F]")


def _add_title_fast_path(title: str, pattern: str) -> str:
    """Try the shortest possible title first, since a lazy group retries the rest of the pattern at every character."""
    return pattern.replace("(.+?)", f"({title}|.+?)", 1)


_WHOLE_ENTRY = _to_java_regex(_add_title_fast_path(r'[^"]+', rf"\A{ENTRY_PATTERN}\z"))
_EPISODE_IN_TAIL = _to_java_regex(
    _add_title_fast_path(r"[^(]+(?<!\s)", rf"\A[^{{]*+\{{{EPISODE_PATTERN}")
)

# The two patterns above can take quadratic time on very long lines, such as a file with no line endings. Those lines
# use the patterns below, which capture the same groups. They look for text in braces only if the line ends with a
# closing brace and a year, and match a run of whitespace only from its start.
_LONG_LINE_BYTES = 1_000
_ENDS_WITH_BRACES = _to_java_regex(r"\}\s++[0-9]{4}(?:-\?{4})?\z")
_WHOLE_ENTRY_WITHOUT_BRACES = _to_java_regex(
    r'\A"(.+?)"\s++\([0-9]{4}\)\s++[0-9]{4}(?:-\?{4})?\z'
)
_EPISODE_IN_LONG_TAIL = _to_java_regex(
    r"\A[^{]*+\{(.|.+?(?<!\s))\s++\(#([0-9]++\.[0-9]++)\)"
)


def strip(line: Column) -> Column:
    # Trimming a set of characters scans the whole line, so skip it when both ends are visible ASCII.
    """Strip leading and trailing ``WHITE_SPACE`` from a line."""
    starts_visible, ends_visible = (
        F.substring(line.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(starts_visible & ends_visible, line).otherwise(
        F.btrim(line, F.lit(WHITE_SPACE))
    )


def is_noise(stripped: Column) -> Column:
    """Return whether a stripped line is blank, a header or a separator."""
    return reduce(
        or_, (stripped.startswith(prefix) for prefix in NOISE_PREFIXES), stripped == ""
    )


def extract_title(stripped: Column) -> Column:
    """Extract the title from a line, or return an empty string if the line does not match the grammar."""
    is_long_without_braces = (
        F.octet_length(stripped) > _LONG_LINE_BYTES
    ) & ~stripped.rlike(_ENDS_WITH_BRACES)
    return F.when(
        is_long_without_braces,
        F.regexp_extract(stripped, _WHOLE_ENTRY_WITHOUT_BRACES, 1),
    ).otherwise(F.regexp_extract(stripped, _WHOLE_ENTRY, 1))


def extract_tail(stripped: Column, title: Column) -> Column:
    """Extract the text after an entry's quoted title."""
    return F.substr(stripped.cast("binary"), F.octet_length(title) + 3).cast("string")


def parse_tail_fields(tail: Column) -> dict[str, Column]:
    """Parse the fields after an entry's title. Episode fields are empty strings if the entry has no episode."""
    is_long = F.octet_length(tail) > _LONG_LINE_BYTES

    def extract_episode_field(group: int) -> Column:
        long_match, short_match = (
            F.regexp_extract(tail, pattern, group)
            for pattern in (_EPISODE_IN_LONG_TAIL, _EPISODE_IN_TAIL)
        )
        return F.when(is_long, long_match).otherwise(short_match)

    return {
        "release_year": F.right(F.substring_index(tail, ")", 1), F.lit(4)).try_cast(
            "int"
        ),
        "additional_info": F.right(
            tail, F.when(tail.endswith("?"), len("2001-????")).otherwise(len("2001"))
        ),
        "episode_title": extract_episode_field(1),
        "episode_number": extract_episode_field(2),
    }


def rejection_reason(stripped: Column) -> Column:
    """Return the rejection reason for a line that is neither noise nor a valid entry."""
    suffix = F.right(stripped, F.lit(len(" 2001-????")))
    return (
        F.when(~stripped.startswith('"'), "unquoted")
        .when(~suffix.rlike(_to_java_regex(TRAILING_YEAR_PATTERN)), "trailing_year")
        .otherwise("other")
    )


def extract_aired_year(additional_info: Column) -> Column:
    """Extract the year at the start of a line's trailing field, or return null if there is none."""
    return F.substring(additional_info, 1, 4).try_cast("int")
