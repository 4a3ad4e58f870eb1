"""Text renderings of results: percentages, composite keys and JSON lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def percent_text(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a percentage with two decimals, e.g. '66.67%'.

    Rounding is half to even on the exact ratio of the two integer counts (1/32 gives '3.12%',
    1/800 gives '0.12%'), computed with 64-bit integers so no floating-point error can move a
    value across a rounding boundary. Null when the denominator is not positive.
    """
    scaled = numerator.cast("long") * F.lit(10000)
    denom = denominator.cast("long")
    quotient = _floor_div(scaled, denom)
    twice_rest = (scaled - quotient * denom) * F.lit(2)
    round_up = (twice_rest > denom) | ((twice_rest == denom) & (F.pmod(quotient, F.lit(2)) == 1))
    hundredths = quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    text = F.concat(
        _floor_div(hundredths, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(denom > 0, text)


def colon_key(*parts: Column | str) -> Column:
    """Join key parts with ':' as the key-value sinks name their fields."""
    return F.concat_ws(":", *[F.col(p) if isinstance(p, str) else p for p in parts])


def json_pairs(items: Column, key_field: str, value_field: str) -> Column:
    """Render an ordered array of structs as a JSON array of one-member objects.

    ``[{"4":27},{"1":26}]``: each element becomes an object mapping its key text to its value,
    in array order, without spaces.
    """
    return F.to_json(
        F.transform(items, lambda item: F.create_map(item[key_field].cast("string"), item[value_field]))
    )
