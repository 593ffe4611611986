"""String expressions and regex patterns for parsing SAS programs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Latin-1 whitespace characters, including the no-break space.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# Java regexes for a whitespace character, an identifier character, a string that ends at the next
# matching quote, and an integer that does not start in the middle of a digit sequence.
SPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0]"
NAME_CHAR_PATTERN = r"[\p{L}\p{N}_]"
QUOTED_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
INTEGER_PATTERN = r"-?(?<!\d)\d++"

# A SAS string literal, in which quotes are escaped by doubling.
STRING_PATTERN = r"""(?:(?:'[^']*+')++|(?:"[^"]*+")++)"""


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def inside_quotes(quoted: Column) -> Column:
    """Remove the first and last character of a quoted string."""
    return F.substr(quoted, F.lit(2), F.length(quoted) - 2)


def string_content(quoted: Column) -> Column:
    """Unquote a string literal and unescape doubled occurrences of its quote character."""
    quote_char = F.left(quoted, F.lit(1))
    return F.replace(inside_quotes(quoted), F.repeat(quote_char, 2), quote_char)


def find_all(text: Column | str, pattern: str, *group_names: str) -> Column:
    """Extract all matches of ``pattern`` in order, as structs of capture groups 1, 2 and so on."""
    return F.arrays_zip(
        *(
            F.regexp_extract_all(text, F.lit(pattern), group_index).alias(name)
            for group_index, name in enumerate(group_names, start=1)
        )
    )


def has_extension(file_name_col: str, *extensions: str) -> Column:
    """Check whether the file name has one of the given extensions, ignoring case."""
    return F.col(file_name_col).rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")
