"""Split and decode raw log files that may mix UTF-8 and Windows-1252 lines.

Latin-1 maps each byte to one character, which lets string functions operate on arbitrary bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_1 = "ISO-8859-1"

# The byte range where Windows-1252 differs from Latin-1.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def split_lines(content: Column) -> Column:
    """Split content into binary lines, stripping a leading BOM and line endings. The final newline is optional."""
    text = F.replace(
        F.regexp_replace(F.decode(content, _LATIN_1), r"\A\xEF\xBB\xBF", ""),
        F.lit("\r\n"),
        F.lit("\n"),
    )
    lines = F.regexp_extract_all(text, F.lit(r"(?!\z)([^\n]*+)\n?"), 1)
    return F.transform(lines, lambda line: F.encode(line, _LATIN_1))


def decode_line(line: Column) -> Column:
    """Decode a line as UTF-8, falling back to Windows-1252, whose undefined bytes become U+FFFD."""
    latin1_chars = _WINDOWS_BYTES.decode(_LATIN_1)
    cp1252_chars = _WINDOWS_BYTES.decode("cp1252", errors="replace")
    fallback = F.translate(F.decode(line, _LATIN_1), latin1_chars, cp1252_chars)
    return F.coalesce(F.try_validate_utf8(line.cast("string")), fallback)
