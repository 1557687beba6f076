"""Column functions that find and parse a JSON array embedded in page text.

A directory page carries its data in a script such as
``angular.module("app").value("employees", [ ... ]);``. The array starts at
the first ``[`` after the first exact ``.value("<name>",`` and ends at its
matching ``]``. ``from_json`` reads exactly one JSON value from the start of
its input and ignores what follows, so handing it the text from that ``[`` to
the end of the page parses the array with brackets inside strings, escapes and
nesting handled by the JSON parser; an unclosed or invalid array gives null.
Everything stays in the JVM: no Python runs per page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON, as a standard JSON decoder reads it: single quotes, comments,
# unquoted names and stray backslash escapes are all errors.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    # A standard decoder sets no limits; the parser's own would refuse valid input.
    "maxNestingDepth": "2147483647",
    "maxNumLen": "2147483647",
}

TEXT_ARRAY = T.ArrayType(T.StringType())

# Read into a text column, a JSON number is rewritten (1234567890123.5 becomes
# 1.2345678901235E12) and can't be told from a string. So before parsing, every
# string gets the first letter s, names of fields included, and every number
# becomes a string with the first letter n and the digits as they stand.
_REST_OF_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[ \t\r\n]*+(?:[,\]}]|\z))"


def typed(text: Column) -> Column:
    """JSON text with its strings and numbers marked, for ``parse_array``, ``parse_record`` and ``as_text``.

    What is not JSON stays so: a number is only marked where a value may end.
    """
    strings = F.regexp_replace(text, f'(?s)"({_REST_OF_STRING})', '"s$1')
    return F.regexp_replace(strings, rf'(?s)\G((?:[^"0-9-]++|"{_REST_OF_STRING})*+)({_NUMBER})', '$1"n$2"')


def _untyped(text: Column) -> Column:
    """The JSON text that ``typed`` marked."""
    numbers = F.regexp_replace(text, rf'(?s)\G((?:[^"]++|"s{_REST_OF_STRING})*+)"n([^"]*+)"', "$1$2")
    return F.regexp_replace(numbers, f'(?s)"s({_REST_OF_STRING})', '"$1')


def _fields(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f"s{name}", kind) for name, kind in kinds.items()])


# The fields of a person record that a listing keeps. Names are
# case-sensitive; other fields are ignored.
PERSON = _fields(name=T.StringType(), jobTitle=T.StringType(), worksFor=_fields(name=T.StringType()),
                 address=_fields(streetAddress=T.StringType()), telephone=T.StringType())

OFFICE = _fields(name=T.StringType())


def marker(value_name: str) -> str:
    """The exact text that introduces a named embedded value."""
    return f'.value("{value_name}",'


def array_start(html: Column, value_name: str) -> Column:
    """1-based position of the first ``[`` after the first marker; 0 if absent.

    Null when the marker itself is absent, so callers can tell the cases apart.
    """
    at = F.locate(marker(value_name), html)
    return F.when(at > 0, F.call_function("locate", F.lit("["), html, at))


def payload(html: Column, start: Column) -> Column:
    """Page text from the array's opening bracket to the end."""
    return F.when(start > 0, F.substr(html, start))


def parse_record(text: Column, element: T.DataType) -> Column:
    """Parse one JSON object of ``typed`` text."""
    return F.from_json(text, element, JSON_OPTIONS)


def parse_array(text: Column, element: T.DataType) -> Column:
    """Parse a JSON array of ``typed`` text; null if it is not one.

    Only JSON objects become records; any other element is a null record.
    When some element does not fit ``element`` (a number in an array of
    objects, say) each one is parsed on its own, so a valid array is never
    taken for a malformed one.
    """
    return F.coalesce(F.from_json(text, T.ArrayType(element), JSON_OPTIONS), F.transform(
        F.from_json(text, TEXT_ARRAY, JSON_OPTIONS),
        lambda e: F.when(e.startswith("{"), parse_record(e, element))))


def array_elements(text: Column) -> Column:
    """The elements of a JSON array of ``typed`` text, each as plain JSON text."""
    def plain(element: Column) -> Column:
        inside = F.substr(element, F.lit(2))
        quoted = F.to_json(F.array(inside))
        return (F.when(element.isNull(), "null").when(element.startswith("n"), inside)
                .when(element.startswith("s"), F.substr(quoted, F.lit(2), F.length(quoted) - 2))
                .otherwise(_untyped(element)))
    return F.transform(F.from_json(text, TEXT_ARRAY, JSON_OPTIONS), plain)


def plain_number(number: Column) -> Column:
    """A JSON number written out: no exponent, no zeros that say nothing."""
    part = lambda i: F.regexp_extract(number, r"^(-?)([0-9]+)\.?([0-9]*)[eE]?\+?(-?[0-9]*)$", i)
    exponent = F.coalesce(part(4).try_cast("int"), F.lit(0))
    point = F.length(part(2)) + exponent
    digits = F.concat(part(2), part(3))
    digits = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    at = F.greatest(point, F.lit(1))
    whole = F.regexp_replace(F.left(digits, at), "^0+(?=.)", "")
    rest = F.rtrim(F.substr(digits, at + 1), F.lit("0"))
    written = F.concat(part(1), whole, F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    return F.when(number.rlike("[.eE]") & (F.abs(exponent) <= 1000), written).otherwise(number)


def as_text(value: Column) -> Column:
    """A value of a parsed record as text: strings as they are, numbers written out, the rest as JSON."""
    inside = F.substr(value, F.lit(2))
    return (F.when(value.startswith("s"), inside)
            .when(value.startswith("n"), plain_number(inside))
            .otherwise(_untyped(value)))


def listing_fields(person: Column) -> list[Column]:
    """A parsed person record as the five raw listing columns."""
    return [
        as_text(person["sname"]).alias("name"),
        as_text(person["sjobTitle"]).alias("title"),
        as_text(person["sworksFor"]["sname"]).alias("office"),
        as_text(person["saddress"]["sstreetAddress"]).alias("address"),
        as_text(person["stelephone"]).alias("phone"),
    ]
