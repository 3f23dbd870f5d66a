"""Column expressions that turn wire text into typed payment values.

Spark's own casts are more lenient than the wire format allows (they accept
``NaN``, ``inf``, ``5d``, date-only times and seven-digit fractions), so each
value is first checked against the accepted grammar and only then cast with a
``try_cast`` that cannot raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskline.schemas import PAYMENT_FIELDS, WIRE_SCHEMA

# Accepted event times: date, "T" or a space, time, up to six fraction digits,
# and an optional "Z" or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Accepted amounts: a decimal number with optional sign, fraction and exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# Single quotes and a bare NaN are not JSON, though the parser can read them.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def body_text(value: Column) -> Column:
    """The record value read as UTF-8 text."""
    return value.cast("string")


def parse_body(text: Column) -> Column:
    """Parse a JSON object into the ten wire fields as text.

    Strings keep their content, numbers and booleans their JSON text, objects
    and arrays their JSON text; anything that is not a JSON object gives a
    null struct.  Spark's parser ignores what follows the first value, so the text
    is read as the first item of a list of two: anything more gives a longer list,
    a shorter one or no list at all.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), ArrayType(WIRE_SCHEMA), STRICT_JSON)
    return F.transform(F.array(items), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def json_list(text: Column) -> Column:
    """The items of a JSON list as text; null when the whole text is not one list."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",[]]")), "array<array<string>>", STRICT_JSON)
    return F.transform(F.array(items), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; text without an offset is read as UTC."""
    with_offset = F.when(text.rlike(UTC_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), with_offset.try_cast("timestamp"))


def parse_amount(text: Column) -> Column:
    """Decimal text to a double; NaN, infinities and other text give null."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Exactly ``"true"`` is true, null stays null, anything else is false."""
    return text == F.lit("true")


def typed_payment_columns(prefix: str = "") -> list[Column]:
    """The ten typed payment columns from wire-text columns named ``prefix + field``."""
    typed = []
    for name in PAYMENT_FIELDS:
        raw = F.col(prefix + name)
        if name == "event_time":
            value = parse_event_time(raw)
        elif name == "amount":
            value = parse_amount(raw)
        elif name == "is_international":
            value = parse_flag(raw)
        else:
            value = raw
        typed.append(value.alias(name))
    return typed
