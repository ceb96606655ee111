"""Pricing expressions. Inputs are decimals and integers, so every amount is exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopfare.schemas import MONEY


def base_price(unit_price: Column, quantity: Column) -> Column:
    """Compute the price of the goods, excluding delivery."""
    return (unit_price * quantity).cast(MONEY)


def delivery_fee(
    weight: Column, quantity: Column, weight_fee: Column, distance: Column
) -> Column:
    """Compute the delivery fee, which the store charges per unit of weight per unit of distance."""
    return (weight * quantity * weight_fee * distance).cast(MONEY)


def total_price(subtotal: Column, fee: Column) -> Column:
    return (subtotal + fee).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum a group's amounts exactly, returning 0 if it has no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def distance_or_infinity(distance: Column) -> Column:
    """Cast a distance to double, replacing null (no route) with infinity."""
    return F.coalesce(distance.cast("double"), F.lit(float("inf")))
