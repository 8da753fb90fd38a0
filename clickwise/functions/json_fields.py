"""Strict extraction of the six click fields from one JSON log line.

Spark's JSON reader stops after the first complete value and ignores whatever follows
it, so a line such as ``{...}{...}`` or ``{...} junk`` would pass as one object. To accept
only lines that are exactly one JSON object (surrounding white space allowed), the line
is parsed as the first item of an array, followed by one that holds a hash of the line.
Whatever else the line contains, also brackets that close the array early, keeps that
second item from its place. The object itself is
read as an ordered ``map<string,string>``: numbers keep their text, escapes are decoded,
JSON null becomes a null value and an exactly repeated key keeps its later value.
Keys then match case-insensitively, the later spelling winning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwise.functions.text import strip_control

# The six keys of a click line, in the order the load balancers write them.
CLICK_KEYS = ("user.ip", "user.accountId", "page", "host.timestamp", "host", "host.sequence")

_ITEMS_SCHEMA = "array<map<string,string>>"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}
_INTEGER_TEXT = r"\A-?[0-9]+\z"


def parse_items(line: Column) -> Column:
    """The line as the first item of a parsed array; see ``only_object`` for what it must hold."""
    end = F.concat(F.lit(',{"end":"'), F.xxhash64(line).cast("string"), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), line, end), _ITEMS_SCHEMA, _STRICT_JSON)


def only_object(items: Column, line: Column) -> Column:
    """map<string,string> of the line's keys and values, or null unless the line is exactly one JSON object."""
    end = F.try_element_at(F.try_element_at(items, F.lit(2)), F.lit("end"))
    return F.when((F.size(items) == 2) & (end == F.xxhash64(line).cast("string")), F.try_element_at(items, F.lit(1)))


def field(obj: Column, key: str) -> Column:
    """Value of a key matched case-insensitively; among several spellings the later one wins."""
    wanted = key.lower()
    matches = F.filter(F.map_entries(obj), lambda e: F.lower(e.getField("key")) == F.lit(wanted))
    return F.try_element_at(matches, F.lit(-1)).getField("value")


def click_fields(obj: Column, names: dict[str, str]) -> Column:
    """A struct of the values of ``CLICK_KEYS``, each named by ``names``.

    Objects with just these keys in their usual order, nearly all of a log, are read by position.
    All others have their keys compared in every spelling.
    """
    values = F.map_values(obj)
    usual = F.struct(*[F.get(values, F.lit(i)).alias(names[key]) for i, key in enumerate(CLICK_KEYS)])
    other = F.struct(*[field(obj, key).alias(names[key]) for key in CLICK_KEYS])
    return F.when(F.map_keys(obj) == F.array(*map(F.lit, CLICK_KEYS)), usual).otherwise(other)


def has_field(obj: Column, key: str) -> Column:
    wanted = key.lower()
    return F.exists(F.map_keys(obj), lambda k: F.lower(k) == F.lit(wanted))


def integer_value(text: Column) -> Column:
    """BIGINT of an integer written as a JSON number or a string of an optional minus and digits."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def account_text(raw: Column) -> Column:
    """Account id text: trimmed of characters up to U+0020 at both ends."""
    return strip_control(raw)
