"""Line splitting, charset detection and decoding for the binary content of listing files.

Until its charset is known, a line is *raw*: decoded as ISO-8859-1, which losslessly maps each byte to one character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.expressions import bind_once

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
ASCII = "ascii"
UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"

_USUAL_LINE_BYTES = 4096


def has_byte_order_mark(content: Column) -> Column:
    return F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)


def strip_byte_order_mark(content: Column) -> Column:
    return F.when(
        has_byte_order_mark(content), F.substr(content, F.lit(len(BYTE_ORDER_MARK) + 1))
    ).otherwise(content)


def split_into_line_chunks(content: Column, count: int) -> Column:
    """Split bytes into an array of about ``count`` line-aligned chunks, scanning only near the chunk boundaries."""

    def build_chunks(data: Column) -> Column:
        size = F.octet_length(data)
        chunk_size = (size / count).cast("int") + 1

        def extract_chunk(offset: Column) -> Column:
            start = F.when(offset == 0, 0).otherwise(_next_line_start(data, offset))
            return F.substr(
                data, start + 1, _next_line_start(data, offset + chunk_size) - start
            )

        return F.transform(F.sequence(F.lit(0), size, chunk_size), extract_chunk)

    return bind_once(content, build_chunks)


def _next_line_start(content: Column, offset: Column) -> Column:
    """Return the 0-based offset just past the first line ending at or after ``offset``, or the content size if none."""

    def search(*length: Column) -> Column:
        segment = F.decode(F.substr(content, offset + 1, *length), LATIN_1)
        # Match a CR only if the next byte is known not to be LF, so that a CRLF is never split.
        return offset + F.nullif(
            F.regexp_instr(segment, F.lit(r"\n|\r[^\n]")), F.lit(0)
        )

    return F.coalesce(
        search(F.lit(_USUAL_LINE_BYTES)), search(), F.octet_length(content)
    )


def decode_latin1(content: Column) -> Column:
    return F.decode(content, LATIN_1)


def split_raw_lines(content: Column) -> Column:
    """Split bytes into raw lines on LF, CRLF or CR. A trailing line ending does not add an empty line."""

    def drop_trailing_empty_line(lines: Column) -> Column:
        return F.slice(
            lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
        )

    # Normalizing line endings and splitting on one character is about three times as fast as a regex split.
    text = decode_latin1(content)
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return bind_once(F.split(text, "\n"), drop_trailing_empty_line)


def is_non_ascii(raw: Column) -> Column:
    """Return whether a raw line contains a byte above 127."""
    return F.octet_length(raw) > F.length(raw)


def _as_utf8(raw: Column) -> Column:
    return F.encode(raw, LATIN_1).cast("string")


def is_non_ascii_utf8(raw: Column) -> Column:
    """Return whether a raw line contains a byte above 127 and is valid UTF-8."""
    return is_non_ascii(raw) & F.is_valid_utf8(_as_utf8(raw))


def detect_encoding(
    marked: Column, non_ascii_lines: Column, valid_utf8_lines: Column
) -> Column:
    """Return UTF-8 if there is a BOM or most non-ASCII lines are valid UTF-8, otherwise ASCII or ISO-8859-1."""
    is_mostly_utf8 = valid_utf8_lines > non_ascii_lines / 2
    return (
        F.when(marked | is_mostly_utf8, UTF_8)
        .when(non_ascii_lines == 0, ASCII)
        .otherwise(LATIN_1)
    )


def decode(raw: Column, encoding: Column) -> Column:
    """Decode a raw line using its detected encoding. In UTF-8, each maximal ill-formed subpart becomes one U+FFFD."""
    return F.when(
        (encoding == UTF_8) & is_non_ascii(raw), F.make_valid_utf8(_as_utf8(raw))
    ).otherwise(raw)
