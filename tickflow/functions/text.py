"""Text rendering: plain decimal numbers and line-protocol lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(x: Column) -> Column:
    """A finite double as plain decimal text that reads back to the same double.

    Spark renders doubles with the shortest round-trip digits but switches to
    scientific notation below 1e-3 and from 1e7 (``1.2952E-4``, ``2.0853E7``).
    This keeps those digits and only moves the decimal point, so the text is
    exact and free of exponents.  Non-finite values give null.
    """
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.when(s.contains("E"), F.substring_index(s, "E", -1).cast("int")).otherwise(F.lit(0))
    neg = mant.startswith("-")
    body = F.regexp_replace(mant, "^-", "")
    int_len = F.instr(body, ".") - 1
    digits = F.regexp_replace(body, "[.]", "")
    point = int_len + exp
    n = F.length(digits)
    unsigned = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    text = F.when(s.contains("E"), F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), unsigned)).otherwise(s)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), text)


def escape_tag(s: Column) -> Column:
    """Escape a line-protocol tag value: comma, space and equals sign."""
    return F.regexp_replace(s, r"([, =])", r"\\$1")


def line_protocol(symbol: Column, price: Column, quantity: Column, flag: Column, nanos: Column,
                  measurement: str = "trades") -> Column:
    """``trades,symbol=S price=P,quantity=Q,is_buyer_maker=Fi N`` for one trade."""
    return F.concat(
        F.lit(measurement + ",symbol="),
        escape_tag(symbol),
        F.lit(" price="),
        plain_decimal(price),
        F.lit(",quantity="),
        plain_decimal(quantity),
        F.lit(",is_buyer_maker="),
        flag.cast("string"),
        F.lit("i "),
        nanos.cast("string"),
    )
