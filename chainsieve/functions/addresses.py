"""Address validation and normalization. Jobs compare addresses as exact strings unless documented otherwise."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that some exporters write for a missing receiver.
NO_RECEIVER = "0"

NORMALIZED_ADDRESS_PATTERN = r"\A0x[0-9a-f]{40}\z"


def _translate_letters(text: Column, old: str, new: str) -> Column:
    # translate() is slow, and most values don't need it.
    return F.when(
        text.rlike(f"[{old[0]}-{old[-1]}]"), F.translate(text, old, new)
    ).otherwise(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return _translate_letters(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return _translate_letters(text, string.ascii_lowercase, string.ascii_uppercase)


def fold_address(address: Column) -> Column:
    """Normalize an address by trimming spaces and lowercasing it. Return null if the result is empty."""
    trimmed = F.trim(address)
    return F.when(trimmed != "", ascii_lower(trimmed))


def is_normalized_address(address: Column) -> Column:
    """Check whether the address is ``0x`` followed by 40 lowercase hex digits. Return false for null."""
    return address.isNotNull() & address.rlike(NORMALIZED_ADDRESS_PATTERN)


def is_missing_receiver(to_address: Column) -> Column:
    """Check whether a transaction has no receiver, as in a contract creation."""
    return to_address.isNull() | (to_address == NO_RECEIVER)


def is_account(address: Column) -> Column:
    """Check that the address is not null, empty or the `NO_RECEIVER` placeholder."""
    return address.isNotNull() & ~address.isin("", NO_RECEIVER)
