"""Screening request parsing and response formatting."""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainsieve.chains import CHAIN_IDS, DEFAULT_CHAIN

# Marks an incoming transaction. The misspelling matches what callers send.
INCOMING_KEYWORD = "recive"

# Required request fields, in validation order.
REQUIRED_FIELDS = ("transaction", "space", "with_user")


@dataclass(frozen=True)
class MessageTemplates:
    """User-facing message templates. All warnings support ``{address}``; long ones also support ``{chain}``."""

    incoming: str = (
        "Warning: flagged address {address} sent you a transaction on {chain}."
    )
    outgoing: str = "Warning: you are sending to flagged address {address} on {chain}."
    short_incoming: str = "Warning: risky transaction from {address}."
    short_outgoing: str = "Warning: risky transaction to {address}."
    confirmation: str = "Confirm this transaction before continuing."


DEFAULT_TEMPLATES = MessageTemplates()


def _render_template(template: str, **values: Column) -> Column:
    parts = [F.lit("")]
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name])
    return F.concat(*parts)


def request_error() -> Column:
    """Return an error message for the first missing required field, or null if all are present."""
    return F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"missing field: {name}")
            for name in REQUIRED_FIELDS
        )
    )


def route_chain(space: Column) -> Column:
    """Return the chain to screen against: ``space`` if it exactly matches a known chain, else `DEFAULT_CHAIN`."""
    return F.when(space.isin(*CHAIN_IDS), space).otherwise(DEFAULT_CHAIN)


def request_direction(transaction: Column) -> Column:
    """Return ``in`` for an exact match of `INCOMING_KEYWORD`, otherwise ``out``."""
    return F.when(transaction == INCOMING_KEYWORD, "in").otherwise("out")


def resolve_sender_receiver(
    direction: Column, user: Column, counterparty: Column
) -> tuple[Column, Column]:
    """Return ``(sender, receiver)``, given the direction relative to the user."""
    is_incoming = direction == "in"
    return F.when(is_incoming, counterparty).otherwise(user), F.when(
        is_incoming, user
    ).otherwise(counterparty)


def warning_message(
    direction: Column,
    address: Column,
    chain: Column,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
) -> Column:
    """Render the warning for a flagged address, including its chain."""
    incoming, outgoing = (
        _render_template(template, address=address, chain=chain)
        for template in (templates.incoming, templates.outgoing)
    )
    return F.when(direction == "in", incoming).otherwise(outgoing)


def warning_message_short(
    direction: Column, address: Column, templates: MessageTemplates = DEFAULT_TEMPLATES
) -> Column:
    """Render the warning for a flagged address, omitting its chain."""
    incoming, outgoing = (
        _render_template(template, address=address)
        for template in (templates.short_incoming, templates.short_outgoing)
    )
    return F.when(direction == "in", incoming).otherwise(outgoing)


def response_json(
    error: Column, transaction: Column, templates: MessageTemplates = DEFAULT_TEMPLATES
) -> Column:
    """Build the JSON response: the error if present, else a confirmation prompt with the ``transaction`` struct."""
    success = F.struct(
        F.lit(True).alias("success"),
        F.lit(templates.confirmation).alias("warning"),
        transaction.alias("transaction"),
    )
    failure = F.struct(error.alias("error"))
    return F.when(
        error.isNull(), F.to_json(success, {"ignoreNullFields": "false"})
    ).otherwise(F.to_json(failure))
