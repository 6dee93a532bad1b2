"""Column expressions derived from account attributes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# Account side codes. Both letters are Cyrillic; a Latin A is treated as an unknown side.
ASSET = "А"
LIABILITY = "П"

# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")


def side_sign(side_col: str = "char_type") -> Column:
    """Return the sign of a debit's effect on the balance: 1 asset, -1 liability, 0 unknown."""
    return (
        when(col(side_col) == ASSET, 1)
        .when(col(side_col) == LIABILITY, -1)
        .otherwise(0)
    )


def balance_change(net_debit: Column, sign: Column) -> Column:
    """Return the balance change caused by a net debit, or null if the account side is unknown."""
    return when(sign == 1, net_debit).when(sign == -1, -net_debit)


def ledger_account(account_number_col: str = "account_number") -> Column:
    """Extract the five-character chart-of-accounts code from an account number."""
    return substring(account_number_col, 1, 5)


def is_rouble(
    code_col: str = "currency_code", rouble_codes: Sequence[str] = ROUBLE_CODES
) -> Column:
    """Return whether the currency code is a rouble code."""
    return col(code_col).isin(*rouble_codes)
