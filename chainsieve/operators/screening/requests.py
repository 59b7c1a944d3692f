"""Evaluate screening requests, build the responses and audit past results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions import messages
from chainsieve.functions.addresses import fold_address
from chainsieve.functions.messages import DEFAULT_TEMPLATES, MessageTemplates
from chainsieve.functions.times import DAY, HOUR, floor_to, iso_text, utc_date
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.membership import Watchlist, get_distinct_entries
from chainsieve.operators.transactions import PARTY_COLUMNS
from chainsieve.schemas import LONG, STRING, make_schema
from chainsieve.sources.scratch import measure, materialize

# Warnings and payments share a join key: chain, payer (user_address) and payee (with_user).
_PAYMENT_KEY_SCHEMA = make_schema(chain=STRING, user_address=STRING, with_user=STRING)
WARNED_PAYERS_SCHEMA = make_schema(
    _PAYMENT_KEY_SCHEMA, request_id=LONG, received_at=LONG
)
PAYMENTS_SCHEMA = make_schema(_PAYMENT_KEY_SCHEMA, _id=STRING, block_timestamp=LONG)


def route_requests(requests: DataFrame) -> DataFrame:
    """Add a validation ``error`` column, plus ``chain`` and ``direction`` for valid requests."""
    is_valid = F.col("error").isNull()
    return requests.withColumn("error", messages.request_error()).withColumns(
        {
            "chain": F.when(is_valid, messages.route_chain(F.col("space"))),
            "direction": F.when(
                is_valid, messages.request_direction(F.col("transaction"))
            ),
        }
    )


def select_request_lookup_keys(requests: DataFrame) -> DataFrame:
    """Return the watchlist lookup key (chain and address) of each request."""
    return route_requests(requests).select("chain", "with_user")


def evaluate_requests(
    requests: DataFrame,
    watchlist: Watchlist,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Route requests and add ``is_risky`` and, for hits, a ``message`` that echoes the caller's ``space``."""
    with_flags = watchlist.mark(route_requests(requests), {"is_risky": "with_user"})
    warning = messages.warning_message(
        F.col("direction"), F.col("with_user"), F.col("space"), templates
    )
    return with_flags.withColumn("message", F.when(F.col("is_risky"), warning))


def select_verdicts(evaluated_requests: DataFrame) -> DataFrame:
    """Select the result columns returned to the caller of each evaluated request."""
    return evaluated_requests.select(
        "request_id",
        "user_address",
        "chain",
        "direction",
        "is_risky",
        "message",
        "error",
    )


def request_warnings(evaluated_requests: DataFrame) -> DataFrame:
    """Build outbox rows for risky requests with a non-null recipient."""
    hits = evaluated_requests.where(
        F.col("is_risky") & F.col("user_address").isNotNull()
    )
    return hits.select(
        "request_id", F.col("user_address").alias("recipient"), "received_at", "message"
    )


def build_edition_warnings(
    requests: DataFrame,
    editions: DataFrame,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Build request warnings from one edition per chain, adding ``chain``, ``flagged_address`` and ``edition_at``."""
    entries = materialize(
        get_distinct_entries(editions, "published_at").toDF(
            "chain", "with_user", "edition_at"
        )
    )
    hits = lookup_join(
        route_requests(requests).where("user_address IS NOT NULL"),
        entries,
        ["chain", "with_user"],
    )
    return hits.select(
        "request_id",
        F.col("user_address").alias("recipient"),
        "chain",
        F.col("with_user").alias("flagged_address"),
        "received_at",
        "edition_at",
        messages.warning_message(
            F.col("direction"), F.col("with_user"), F.col("space"), templates
        ).alias("message"),
    )


def build_request_replies(
    requests: DataFrame, templates: MessageTemplates = DEFAULT_TEMPLATES
) -> DataFrame:
    """Build the JSON reply to each request, resolving its sender and receiver. No watchlist lookup is performed."""
    sender, receiver = messages.resolve_sender_receiver(
        F.col("direction"), F.col("user_address"), F.col("with_user")
    )
    reply_columns = {
        "from_address": sender,
        "to_address": receiver,
        "item_timestamp": iso_text(F.col("received_at")),
    }
    resolved_requests = route_requests(requests).withColumns(
        {
            name: F.when(F.col("error").isNull(), value)
            for name, value in reply_columns.items()
        }
    )
    transaction = F.struct(
        *PARTY_COLUMNS, F.col("received_at").alias("block_timestamp"), "item_timestamp"
    )
    reply = messages.response_json(F.col("error"), transaction, templates)
    return resolved_requests.select("request_id", *reply_columns, reply.alias("reply"))


def find_warned_payers(requests: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the distinct risky outgoing requests, with schema `WARNED_PAYERS_SCHEMA`."""
    outgoing = (
        route_requests(requests)
        .where("direction = 'out'")
        .select(WARNED_PAYERS_SCHEMA.names)
    )
    return watchlist.keep(outgoing, "with_user").distinct()


def find_payments_to_listed(transactions: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the distinct transactions sent to a listed address, with schema `PAYMENTS_SCHEMA`."""
    payments = transactions.select(
        "chain", *PARTY_COLUMNS, "_id", "block_timestamp"
    ).toDF(*PAYMENTS_SCHEMA.names)
    return watchlist.keep(payments, "with_user").distinct()


def find_ignored_warnings(
    warned_payers: DataFrame, payments: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Match each warning to the user's payments to the flagged address up to ``window_seconds`` later.

    The join key includes a time bucket (``period``), so each warning is compared with the payments in two buckets
    rather than with every payment between the same parties.
    """
    period = floor_to(F.col("received_at"), window_seconds)
    bucketed_warnings = warned_payers.withColumn(
        "period", F.explode(F.array(period, F.try_add(period, F.lit(window_seconds))))
    )
    bucketed_payments = payments.withColumn(
        "period", floor_to(F.col("block_timestamp"), window_seconds)
    )
    delay = (F.col("block_timestamp") - F.col("received_at")).alias("delay_seconds")
    matches = bucketed_warnings.join(
        bucketed_payments, [*_PAYMENT_KEY_SCHEMA.names, "period"]
    ).where(delay.between(0, window_seconds))
    return matches.select(
        "request_id", "_id", *_PAYMENT_KEY_SCHEMA.names, delay, "block_timestamp"
    )


def build_daily_report(evaluated_requests: DataFrame) -> DataFrame:
    """Count requests, default-chain fallbacks and hits per UTC day and chain. Invalid requests have a null chain."""
    is_hit = F.col("is_risky")
    return evaluated_requests.groupBy(
        utc_date(F.col("received_at")).alias("request_date"), "chain"
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("space") != F.col("chain")).alias("fallbacks"),
        F.count_if(is_hit).alias("hits"),
        F.count_distinct(F.when(is_hit, F.col("user_address"))).alias("warned_users"),
        F.count_distinct(F.when(is_hit, F.col("with_user"))).alias("flagged_addresses"),
    )


def find_near_misses(evaluated_requests: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return requests without a hit whose address matches after normalization or is listed on another chain."""
    listings = watchlist.chains_by(fold_address(F.col("user_address")).alias("folded"))
    misses = evaluated_requests.where("error IS NULL AND NOT is_risky").withColumn(
        "folded", fold_address(F.col("with_user"))
    )
    reason = F.when(F.array_contains("chains", F.col("chain")), "spelling").otherwise(
        "other_chain"
    )
    near_misses = lookup_join(misses, listings, ["folded"]).withColumn(
        "listed_chains", F.array_join("chains", ",")
    )
    return near_misses.select(
        "request_id", "chain", "with_user", reason.alias("reason"), "listed_chains"
    ).distinct()


def _split_editions_by_day(requests: DataFrame, editions: DataFrame) -> DataFrame:
    """Return each edition's validity intervals ``[since, until)``, split at the start of every day with requests."""
    boundaries = editions.selectExpr(
        "chain", "published_at AS since", "published_at"
    ).union(
        requests.selectExpr("chain", "day AS since", "bigint(NULL) AS published_at")
    )
    chain_window = Window.partitionBy("chain").orderBy("since")
    return (
        boundaries.groupBy("chain", "since")
        .agg(F.max("published_at").alias("published_at"))
        .select(
            "chain",
            floor_to(F.col("since"), DAY).alias("day"),
            "since",
            F.lead("since").over(chain_window).alias("until"),
            F.max("published_at").over(chain_window).alias("edition_at"),
        )
    )


def evaluate_requests_as_of(requests: DataFrame, editions: DataFrame) -> DataFrame:
    """Evaluate each valid request against the edition of its chain's watchlist in effect when it was received.

    The as-of join is an equi-join on the day, so each request is compared only with the editions in effect that day.
    """
    valid_requests = (
        route_requests(requests)
        .where("error IS NULL")
        .select("request_id", "chain", "with_user", "received_at")
    )
    with_day = valid_requests.withColumn("day", floor_to(F.col("received_at"), DAY))
    with_intervals = lookup_join(
        with_day.distinct(),
        materialize(_split_editions_by_day(with_day, editions)),
        ["chain", "day"],
    )
    with_edition = with_intervals.where(
        "received_at >= since AND (until IS NULL OR received_at < until)"
    )
    entries = get_distinct_entries(editions, "published_at").selectExpr(
        "chain",
        "published_at AS edition_at",
        "user_address AS with_user",
        "true AS is_member",
    )
    evaluated_requests = lookup_join(
        with_edition, measure(entries), ["chain", "edition_at", "with_user"], "left"
    )
    return evaluated_requests.select(
        "request_id",
        "chain",
        "edition_at",
        F.col("is_member").isNotNull().alias("is_risky"),
    )
