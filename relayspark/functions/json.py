"""Strict JSON typing on the JVM through Spark's VARIANT functions.

``from_json`` accepts any token for a string field and cannot tell ``5`` from
``"5"``. Parsing once into a VARIANT keeps the JSON type of every value, so a
field can be checked for being an integer, a number, text or an object before
it is read, without any Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """VARIANT of ``text``; NULL for NULL, blank or invalid JSON text, also if only its beginning is valid.

    ``try_parse_json`` stops after the first value. Inside an array, anything
    that follows is either invalid or a second element. Only a text that closes
    the array itself gets past that, and it is invalid as a field of an object.

    JSON allows an object to repeat a name, and the last value counts. Spark
    accepts that only with a setting, which this turns on for the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    whole = ~F.contains(t, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull() & whole,
                  F.try_variant_get(listed, "$[0]", "variant"))


def path_of(name: str) -> str:
    """JSON path selecting the top-level field ``name``."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v, *names: str) -> Column:
    """The VARIANT at ``v.names[0].names[1]...``; SQL NULL when absent."""
    path = "$" + "".join(path_of(n)[1:] for n in names)
    return F.try_variant_get(_col(v), path, "variant")


def type_name(v) -> Column:
    """Spark's name for the JSON value's type (BIGINT, DECIMAL(4,2), STRING, OBJECT<...>, VOID...)."""
    return F.schema_of_variant(_col(v))


def kind_of_type(t) -> Column:
    """JSON type for a Spark variant type name (see :func:`type_name`); NULL stays NULL."""
    t = _col(t)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .otherwise("number"))


def kind(v) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null.

    SQL NULL (an absent field) gives NULL.
    """
    return kind_of_type(type_name(_col(v)))


def fields_struct(v, names: list[str]) -> Column:
    """A JSON object's fields ``names`` as a struct of VARIANTs (absent -> NULL);
    NULL when the value is not an object. One pass over the object."""
    spec = ", ".join(f"`{n}`: variant" for n in names)
    return F.try_variant_get(_col(v), "$", f"struct<{spec}>")


def is_integer(v) -> Column:
    """True when the value is a JSON integer that fits a 64-bit long."""
    return type_name(_col(v)).isin(*INTEGER_TYPES)


def is_present(v) -> Column:
    """Field present with a non-null JSON value."""
    v = _col(v)
    return v.isNotNull() & ~F.is_variant_null(v)


def as_long(v) -> Column:
    """The value as bigint when it is a JSON integer, else NULL."""
    v = _col(v)
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    v = _col(v)
    return F.when(kind(v) == "number", F.try_variant_get(v, "$", "double"))


def as_string(v) -> Column:
    """The unescaped text when the value is a JSON string, else NULL."""
    v = _col(v)
    return F.when(kind(v) == "string", F.try_variant_get(v, "$", "string"))


def utc_timestamp_text(text) -> Column:
    """ISO-8601 text read as a UTC instant, microseconds kept; NULL if unparsable.

    Text without a zone designator is read as UTC rather than in the session
    time zone.
    """
    t = _col(text)
    zoned = F.when(t.rlike(r"(?i)(z|[+-]\d{2}(:?\d{2})?)$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def as_timestamp(v) -> Column:
    """The value as a UTC timestamp when it is a JSON string holding one, else NULL."""
    return utc_timestamp_text(as_string(v))


def top_level_fields(v) -> Column:
    """``map<string, variant>`` of a JSON object's top-level fields; NULL otherwise."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")
