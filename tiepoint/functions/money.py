"""Exact decimal arithmetic on amounts and accounting sign conventions for events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Event types that keep their source sign, and those that always reduce the merchant payable.
SIGN_PRESERVING_TYPES = ("SETTLED", "ADJUSTED")
RETURN_TYPES = ("REVERSED", "CHARGEBACK")


def round_to_cents(amount_col: str) -> Column:
    """Round a raw amount to two decimal places, with ties rounded away from zero."""
    return col(amount_col).cast(AMOUNT_TYPE)


def signed_amount(
    event_type_col: str = "event_type", net_col: str = "net_amount"
) -> Column:
    """Return an event's signed contribution to the merchant payable, or null for an unknown event type.

    Sources send reversals and chargebacks with either sign, so those amounts are forced negative.
    """
    event_type = col(event_type_col)
    return when(event_type.isin(*RETURN_TYPES), -F.abs(net_col)).when(
        event_type.isin(*SIGN_PRESERVING_TYPES), col(net_col)
    )


def ledger_amount(
    debit_col: str = "debit_amount", credit_col: str = "credit_amount"
) -> Column:
    """Return a journal line's effect on a liability account (credit minus debit), or null if either is null."""
    return (col(credit_col) - col(debit_col)).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)
