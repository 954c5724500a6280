"""Column expressions for reading loosely typed JSON records.

Trade records and exchange frames arrive as JSON text with keys that differ
only by case (``e``/``E``, ``t``/``T``), optional keys, JSON nulls and values of
the wrong type.  A struct schema cannot hold two fields that differ only by
case, so records are parsed once into a ``VARIANT`` and each key is read from
it by exact path.  Every helper here is a JVM-side expression.

Decoding runs in layers so that no expression is evaluated twice: the parse
is one column, each key's value and JSON type name are columns of the next
projection (:func:`extract`), and typed values are read from those
(:func:`string_of`, :func:`long_of`, …).

Spark makes one Java method of all layers, and Java interprets methods of more
than 8,000 bytes for good, at about half the speed.  So expressions here are short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), an optional exponent, optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer as text, with optional sign and surrounding white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Variant type names of JSON integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(c: Column) -> Column:
    """Binary or string column as text, or null when it is not valid UTF-8."""
    return F.try_validate_utf8(c.cast("string"))


_AFTER = "~end~"


# Where :func:`with_value` leaves the parsed value.
VALUE = "$[0]"


def with_value(df: DataFrame, text: str) -> DataFrame:
    """Add ``_whole``, a variant that holds column ``text`` parsed at path ``VALUE``, and ``_kind``, the value's JSON type.

    ``_whole`` is null when the text is not exactly one JSON value.  The parser
    stops after the first value it reads, so the text is read as the first item
    of an array that must end with a marker right after it.  The marker never
    occurs in the text: where the usual one does, it is a longer string than
    the text itself.  Of a key that an object repeats, the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(text)
    marker = F.when(raw.contains(_AFTER), F.repeat(F.lit("~"), F.length(raw) + 1)).otherwise(F.lit(_AFTER))
    read = df.withColumn("_whole", F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), marker, F.lit('"]'))))
    alone = F.try_variant_get("_whole", "$[1]", "string") == marker
    whole = read.withColumn("_whole", F.when(alone, F.col("_whole")))
    # Naming an object's type means naming those of all its fields, and most texts show by their first letter that they are objects.
    known = F.when(F.col("_whole").isNotNull() & raw.startswith("{"), F.lit("OBJECT"))
    return whole.withColumn("_kind", known.otherwise(kind(F.try_variant_get("_whole", VALUE, "variant"))))


def with_parsed(df: DataFrame, text: str) -> DataFrame:
    """Add ``_json``, column ``text`` parsed into a variant, and ``_kind``, its JSON type (fields are not always named).

    ``_json`` is null when the text is not exactly one JSON value.  It is a copy
    of the parsed value; :func:`extract` does without one after :func:`with_value`.
    """
    return with_value(df, text).withColumn("_json", F.try_variant_get("_whole", VALUE, "variant")).drop("_whole")


def kind(v: Column) -> Column:
    """The variant's type name (``STRING``, ``BIGINT``, ``OBJECT<…>``, ``VOID`` for null)."""
    return F.schema_of_variant(v)


def json_type(k: Column) -> Column:
    """JSON's own name for a variant type name."""
    return (F.when(k == "STRING", "string").when(k == "BOOLEAN", "boolean").when(k == "VOID", "null")
            .when(k.startswith("OBJECT"), "object").when(k.startswith("ARRAY"), "array").otherwise("number"))


def field(v: Column, key: str, at: str = "$") -> Column:
    """The value under an exact, case-sensitive key of the object at path ``at``; SQL null when the key is absent."""
    return F.try_variant_get(v, at + "['" + key + "']", "variant")


def _safe(key: str) -> str:
    """A column-name form of ``key`` that stays unique without case (``e`` vs ``E``)."""
    return "".join("_" + c.lower() if c.isupper() else c for c in key)


def value_col(key: str, prefix: str = "") -> str:
    return f"_v_{prefix}{_safe(key)}"


def kind_col(key: str, prefix: str = "") -> str:
    return f"_k_{prefix}{_safe(key)}"


def extract(df: DataFrame, source: str, keys, prefix: str = "", at: str = "$") -> DataFrame:
    """Add, for each key of the object at path ``at``, its value (``_v_<key>``) and JSON type name (``_k_<key>``).

    The value is SQL null when the key is absent; the type name is ``VOID``
    when the key holds JSON null.
    """
    keys = list(keys)
    vals = df.select("*", *[field(F.col(source), k, at).alias(value_col(k, prefix)) for k in keys])
    return vals.select("*", *[kind(F.col(value_col(k, prefix))).alias(kind_col(k, prefix)) for k in keys])


def _v(key: str, prefix: str) -> Column:
    return F.col(value_col(key, prefix))


def _k(key: str, prefix: str) -> Column:
    return F.col(kind_col(key, prefix))


def is_object_kind(k: Column) -> Column:
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def present(key: str, prefix: str = "") -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return _v(key, prefix).isNotNull()


def is_null(key: str, prefix: str = "") -> Column:
    """True when the key exists and holds JSON null."""
    return F.coalesce(_k(key, prefix) == "VOID", F.lit(False))


def is_string(key: str, prefix: str = "") -> Column:
    return F.coalesce(_k(key, prefix) == "STRING", F.lit(False))


def is_integer(key: str, prefix: str = "") -> Column:
    return F.coalesce(_k(key, prefix).isin(*INTEGER_TYPES), F.lit(False))


def is_number(key: str, prefix: str = "") -> Column:
    """True for any JSON number: integers, decimals and doubles."""
    k = _k(key, prefix)
    return F.coalesce(k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def is_boolean(key: str, prefix: str = "") -> Column:
    return F.coalesce(_k(key, prefix) == "BOOLEAN", F.lit(False))


def string_of(key: str, prefix: str = "") -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(_k(key, prefix) == "STRING", F.try_variant_get(_v(key, prefix), "$", "string"))


def any_text_of(key: str, prefix: str = "") -> Column:
    """The value as text, whatever its type."""
    return F.try_variant_get(_v(key, prefix), "$", "string")


def long_of(key: str, prefix: str = "") -> Column:
    """The value when it is a JSON integer that fits a bigint, else null."""
    return F.when(_k(key, prefix).isin(*INTEGER_TYPES), F.try_variant_get(_v(key, prefix), "$", "bigint"))


def boolean_of(key: str, prefix: str = "") -> Column:
    """The value when it is JSON true or false, else null."""
    return F.when(is_boolean(key, prefix), F.try_variant_get(_v(key, prefix), "$", "boolean"))


_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*"

# A key followed by a number, and all that comes before it since the last match.
# Whole string literals are skipped, so text inside them never looks like a key.
_NUMBER_FIELD = rf'\G([^"]*+(?:{_LITERAL}(?!\s*:\s*{_NUMBER})[^"]*+)*+{_LITERAL}\s*:\s*)({_NUMBER})'


def number_text(raw: Column, *path: str) -> Column:
    """The original JSON text of the number at ``path`` in the JSON text ``raw``.

    A variant normalises numbers (``3035565.0`` becomes ``3035565``), so the
    text is parsed once more with every number under a key put in quotes.
    """
    quoted = F.try_parse_json(F.regexp_replace(raw, _NUMBER_FIELD, '$1"$2"'))
    return F.try_variant_get(quoted, "$" + "".join(f"['{key}']" for key in path), "string")


def text_of(key: str, raw: Column, prefix: str = "", parents: tuple[str, ...] = ()) -> Column:
    """A string value as is, or a number's JSON text; null for other types.

    ``parents`` are the keys that lead from the top of ``raw`` to ``key``.
    """
    return F.when(is_string(key, prefix), F.try_variant_get(_v(key, prefix), "$", "string")).when(
        is_number(key, prefix), number_text(raw, *parents, key)
    )


def finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def double_of(key: str, prefix: str = "") -> Column:
    """A JSON number, or a string reading as a decimal number, as a double.

    Null for other values.  NaN and infinity can come out of this (from
    ``1e400`` or long digit strings); pass the result through
    :func:`only_finite` in a later projection.
    """
    s = F.try_variant_get(_v(key, prefix), "$", "string")
    return F.when(is_number(key, prefix), F.try_variant_get(_v(key, prefix), "$", "double")).when(
        is_string(key, prefix) & s.rlike(DECIMAL_TEXT), s.try_cast("double")
    )


def only_finite(c: Column) -> Column:
    """``c`` when finite, else null.  ``c`` should be a plain column reference."""
    # NaN is greater than infinity.
    return F.when(F.abs(c) < float("inf"), c)


def integer_of(key: str, prefix: str = "") -> Column:
    """A JSON integer, or a string of an integer, as a bigint; null otherwise."""
    s = F.try_variant_get(_v(key, prefix), "$", "string")
    return F.when(is_integer(key, prefix), F.try_variant_get(_v(key, prefix), "$", "bigint")).when(
        is_string(key, prefix) & s.rlike(INTEGER_TEXT), s.try_cast("bigint")
    )


def json_of(key: str, raw: Column, prefix: str = "", parents: tuple[str, ...] = ()) -> Column:
    """The value rendered as JSON text, or ``null`` when the key is absent.

    Numbers other than integers keep their text in ``raw``, whatever their size.
    """
    exact = is_number(key, prefix) & ~is_integer(key, prefix)
    return F.coalesce(F.when(exact, number_text(raw, *parents, key)).otherwise(F.to_json(_v(key, prefix))), F.lit("null"))
