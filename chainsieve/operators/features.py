"""Compute the 17 graph, value and timing features of every address.

Most addresses are aggregated in a single shuffle. However, one address can appear in a third of all transactions,
so the rows of a hot address are never sent to a single task:

1. `compute_minute_stats` reduces them to one fixed-size row per address, direction and minute, mostly map-side.
2. `compute_direction_totals` scans an address's period stats in order. Their row count is bounded by the time range,
   regardless of transaction volume.
3. Counterparties are counted from the distinct pairs, which are partitioned by both addresses.

Incremental updates store the output of `compute_daily_stats` instead, which has fewer rows and can be merged with
late-arriving data.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.addresses import is_missing_receiver
from chainsieve.functions.numbers import finite_or_null, safe_ratio
from chainsieve.functions.times import DAY, MINUTE, floor_to
from chainsieve.operators.joins import SLICES, HotKeys
from chainsieve.operators.transactions import (
    PARTY_COLUMNS,
    amount,
    explode_legs,
    explode_parties,
)
from chainsieve.schemas import (
    ADDRESS_FEATURES,
    DOUBLE,
    FEATURES,
    INT,
    INTS,
    LONG,
    STRING,
    make_schema,
)
from chainsieve.session import get_max_task_rows
from chainsieve.sources.scratch import estimate_size_bytes

# Transaction statistics per address, direction and period: counts of non-null ids and amounts; the total amount
# and the total without a receiver; the mean and the sum of squared deviations; scaled-down copies of the total
# and squared deviations; and timing statistics.
PERIOD_STATS_SCHEMA = make_schema(
    user_address=STRING,
    direction=STRING,
    period=LONG,
    degree=LONG,
    amounts=LONG,
    total=DOUBLE,
    unreceived=DOUBLE,
    mean=DOUBLE,
    squared_deviations=DOUBLE,
    shrunk_total=DOUBLE,
    shrunk_squared_deviations=DOUBLE,
    timestamps=INT,
    first_seen=LONG,
    last_seen=LONG,
    longest_gap=LONG,
)
DAILY_STATS_SCHEMA = make_schema(PERIOD_STATS_SCHEMA, seconds=INTS)

# Periods are keyed by their start timestamp. Rows without a timestamp use this sentinel.
NULL_TIMESTAMP_PERIOD = -(2**63) + 1

# If a sum or square overflows, a copy scaled by this power of two is used instead. Amounts below
# `MIN_SCALABLE_AMOUNT` are negligible in that case and count as 0 in the scaled copy.
OVERFLOW_SCALE_FACTOR = 2.0**-560
MIN_SCALABLE_AMOUNT = 1e100
_SCALED_AMOUNT_SQL = (
    f"if(abs(amount) < {MIN_SCALABLE_AMOUNT}, 0, amount * {OVERFLOW_SCALE_FACTOR})"
)

# Generous estimate of the address bytes per row. Hot key detection is skipped if the input fits in one task.
ADDRESS_BYTES = 128

UNIQUE_DEGREES = ["user_unique_in_degree", "user_unique_out_degree"]

# Maps the name template of each remaining per-direction feature to its column in the direction totals.
DIRECTED_FEATURES = {
    "user_{}_degree": "tx_count",
    "user_mean_{}": "mean_amount",
    "user_stddev_{}": "stddev_amount",
    "num_{}_transactions_per_timestamp": "rate",
    "{}_transaction_rate": "rate",
    "{}_velocity": "velocity",
    "{}_acceleration": "acceleration",
}


def _to_aliased_columns(**expressions: str) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def _with_overflow_fallback(number: str, fallback: str) -> str:
    return f"if(abs({number}) < double('inf'), {number}, {fallback})"


def _build_feature_legs(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    flags = F.col("_id").isNotNull().alias("has_id"), is_missing_receiver(
        F.col("to_address")
    ).alias("lacks_receiver")
    return explode_legs(transactions, *by, amount(), "block_timestamp", *flags)


def _aggregate_by_period(
    legs: DataFrame, by: Sequence[str], length: int, **extra_aggs: str
) -> DataFrame:
    """Aggregate per address, direction and period of ``length`` seconds; ``extra_aggs`` may reference ``second``."""
    timestamp = F.col("block_timestamp")
    with_period = legs.withColumns(
        {
            "period": F.coalesce(
                floor_to(timestamp, length), F.lit(NULL_TIMESTAMP_PERIOD)
            ),
            "second": F.pmod(timestamp, F.lit(length)).cast("int"),
            "shrunk": F.expr(_SCALED_AMOUNT_SQL),
        }
    )
    # Identical amounts are special-cased so that rounding errors cannot produce a nonzero variance.
    mean = _with_overflow_fallback(
        "try_divide(sum(amount), count(amount))",
        f"try_divide(sum(shrunk), count(amount)) / {OVERFLOW_SCALE_FACTOR}",
    )
    return with_period.groupBy(*by, "user_address", "direction", "period").agg(
        *_to_aliased_columns(
            degree="count_if(has_id)",
            amounts="count(amount)",
            total="sum(amount)",
            unreceived="sum(if(lacks_receiver, amount, NULL))",
            mean=f"if(min(amount) = max(amount), min(amount), {mean})",
            squared_deviations="if(min(amount) = max(amount), 0, var_pop(amount) * count(amount))",
            shrunk_total="sum(shrunk)",
            shrunk_squared_deviations="if(min(amount) = max(amount), 0, var_pop(shrunk) * count(amount))",
            **extra_aggs,
        )
    )


def _to_single_row_stats(legs: DataFrame) -> DataFrame:
    """Add the `PERIOD_STATS_SCHEMA` columns without aggregating, treating each row as its own period."""
    zero_deviation_sql = "if(amount IS NULL, NULL, 0D)"
    stats_columns = _to_aliased_columns(
        period=f"coalesce(block_timestamp, {NULL_TIMESTAMP_PERIOD})",
        degree="bigint(has_id)",
        amounts="bigint(amount IS NOT NULL)",
        total="amount",
        unreceived="if(lacks_receiver, amount, NULL)",
        mean="amount",
        squared_deviations=zero_deviation_sql,
        shrunk_total=_SCALED_AMOUNT_SQL,
        shrunk_squared_deviations=zero_deviation_sql,
        timestamps="int(block_timestamp IS NOT NULL)",
        first_seen="block_timestamp",
        last_seen="block_timestamp",
        longest_gap="bigint(NULL)",
    )
    return legs.select("*", *stats_columns)


def _aggregate_legs_by_minute(legs: DataFrame, by: Sequence[str]) -> DataFrame:
    idle_runs = "split(trim(TRAILING '0' FROM bin(seconds)), '1')"
    timing_columns = _to_aliased_columns(
        timestamps="bit_count(seconds)",
        first_seen="period + bit_count((seconds & -seconds) - 1)",
        last_seen="period + length(bin(seconds)) - 1",
        longest_gap=f"CASE WHEN bit_count(seconds) > 1 THEN length(array_max({idle_runs})) + 1L END",
    )
    minute_stats = _aggregate_by_period(
        legs, by, MINUTE, seconds="bit_or(shiftleft(1L, second))"
    )
    return minute_stats.select("*", *timing_columns).drop("seconds")


def compute_minute_stats(
    transactions: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Return the ``by`` and `PERIOD_STATS_SCHEMA` columns per minute.

    A bitmask of the active seconds keeps the aggregation state fixed in size.
    """
    return _aggregate_legs_by_minute(_build_feature_legs(transactions, by), by)


def compute_daily_stats(
    transactions: DataFrame, existing_stats: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Return the ``by`` and `DAILY_STATS_SCHEMA` columns per input day, merged with any matching ``existing_stats``."""
    join_keys = [*by, "user_address", "direction", "period"]
    new_stats = _aggregate_by_period(
        _build_feature_legs(transactions, by), by, DAY, seconds="collect_set(second)"
    )
    joined = new_stats.alias("new").join(existing_stats.alias("old"), join_keys, "left")

    def merge_column(name: str, merge_sql: str | None = None) -> str:
        return f"coalesce({merge_sql or f'new.{name} + old.{name}'}, new.{name}, old.{name}) AS {name}"

    # Means and deviations are combined as in Chan, Golub and LeVeque (1979).
    new_weight = "try_divide(new.amounts, new.amounts + old.amounts)"

    def mean_delta(scale: float) -> str:
        return f"(new.mean * {scale} - old.mean * {scale})"

    def merge_deviations(name: str, scale: float) -> str:
        return merge_column(
            name,
            f"new.{name} + old.{name} + {mean_delta(scale)} * {new_weight} * {mean_delta(scale)} * old.amounts",
        )

    daily_stats = joined.selectExpr(
        *join_keys,
        *map(
            merge_column, ["degree", "amounts", "total", "shrunk_total", "unreceived"]
        ),
        merge_column(
            "mean",
            _with_overflow_fallback(
                f"old.mean + {mean_delta(1)} * {new_weight}",
                f"old.mean * (1 - {new_weight}) + new.mean * {new_weight}",
            ),
        ),
        merge_deviations("squared_deviations", 1),
        merge_deviations("shrunk_squared_deviations", OVERFLOW_SCALE_FACTOR),
        "sort_array(array_union(new.seconds, coalesce(old.seconds, array()))) AS seconds",
    )
    timing_columns = _to_aliased_columns(
        timestamps="size(seconds)",
        first_seen="period + array_min(seconds)",
        last_seen="period + array_max(seconds)",
        longest_gap="bigint(array_max(transform(seconds, (second, i) -> second - get(seconds, i - 1))))",
    )
    return daily_stats.select("*", *timing_columns)


def compute_direction_totals(
    spans: DataFrame, by: Sequence[str] = ("chain",), **extra_aggs: str
) -> DataFrame:
    """Roll up period stats into counts, amounts and timing per address and direction. Undefined values are null.

    ``rate`` is transactions per distinct timestamp, ``velocity`` is the total amount divided by the longest gap, and
    ``acceleration`` is the velocity divided by that gap. ``extra_aggs`` adds named SQL aggregates over ``spans``.
    """
    keys = ["user_address", *by, "direction"]
    # Break ties within a second by amount, so that rounding does not depend on the input order.
    period_window = Window.partitionBy(keys).orderBy("period", "mean")
    cumulative_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Center the means on the address's first mean, as squaring huge amounts would lose their differences.
    first_mean = F.first("mean", ignorenulls=True).over(cumulative_window)
    with_deltas = spans.withColumns(
        {
            "pause": F.try_subtract(
                "first_seen", F.lag("last_seen").over(period_window)
            ),
            "shift": F.col("mean") - first_mean,
            "shrunk_shift": F.col("mean") * OVERFLOW_SCALE_FACTOR
            - first_mean * OVERFLOW_SCALE_FACTOR,
        }
    )

    def stddev_sql(deviations_column: str, shift_column: str) -> str:
        between_period_deviations = f"sum(amounts * {shift_column} * {shift_column}) - try_divide(pow(sum(amounts * {shift_column}), 2), sum(amounts))"
        return f"sqrt(try_divide(sum({deviations_column}) + abs({between_period_deviations}), sum(amounts) - 1))"

    default_gap_sql = "if(sum(if(timestamps > 0, degree, 0)) > 1, 0, NULL)"
    totals = with_deltas.groupBy(keys).agg(
        *_to_aliased_columns(
            tx_count="sum(degree)",
            distinct_timestamps="coalesce(sum(timestamps), 0) - count_if(pause = 0)",
            amounts="sum(amounts)",
            total_amount="sum(total)",
            shrunk_total="sum(shrunk_total)",
            unreceived_amount="sum(unreceived)",
            stddev_amount=stddev_sql("squared_deviations", "shift"),
            shrunk_stddev=stddev_sql("shrunk_squared_deviations", "shrunk_shift"),
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            max_gap_seconds=f"coalesce(max(greatest(longest_gap, pause)), {default_gap_sql})",
            **extra_aggs,
        )
    )

    def divide_total_by(*divisors: str) -> Column:
        unscaled, scaled = (
            reduce(safe_ratio, divisors, total)
            for total in ("total_amount", "shrunk_total")
        )
        return F.coalesce(finite_or_null(unscaled), scaled / OVERFLOW_SCALE_FACTOR)

    derived_columns = {
        "mean_amount": divide_total_by("amounts"),
        "stddev_amount": F.coalesce(
            finite_or_null(F.col("stddev_amount")),
            F.col("shrunk_stddev") / OVERFLOW_SCALE_FACTOR,
        ),
        "rate": safe_ratio("tx_count", "distinct_timestamps"),
        "velocity": divide_total_by("max_gap_seconds"),
        "acceleration": divide_total_by("max_gap_seconds", "max_gap_seconds"),
    }
    return totals.withColumns(derived_columns).drop(
        "amounts", "shrunk_total", "shrunk_stddev"
    )


def get_distinct_pairs(
    transactions: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Return the distinct sender-receiver pairs in which neither address is null."""
    both_not_null = "from_address IS NOT NULL AND to_address IS NOT NULL"
    return transactions.where(both_not_null).select(*by, *PARTY_COLUMNS).distinct()


def _count_counterparties(distinct_legs: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = _to_aliased_columns(
        user_unique_in_degree="count_if(direction = 'in')",
        user_unique_out_degree="count_if(direction = 'out')",
    )
    return distinct_legs.groupBy("user_address", *by).agg(*counts)


def compute_unique_degrees(
    pairs: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Compute the exact counterparty count per address and direction from distinct pairs."""
    return _count_counterparties(explode_legs(pairs, *by), by)


def fill_features(features: DataFrame, by: Sequence[str] = ("chain",)) -> DataFrame:
    """Select the keys and features in their fixed order, replacing null and non-finite features with 0."""
    filled_columns = [
        (
            f"if(abs({name}) < double('inf'), {name}, 0) AS {name}"
            if ADDRESS_FEATURES[name].dataType == DOUBLE
            else f"coalesce({name}, 0) AS {name}"
        )
        for name in FEATURES
    ]
    return features.selectExpr(*by, "user_address", *filled_columns)


def _pivot_by_direction(
    totals: DataFrame, by: Sequence[str], features: Mapping[str, str]
) -> DataFrame:
    def pivot_sql(name: str, direction: str) -> str:
        return f"max(if(direction = '{direction}' AND user_address IS NOT NULL, {name}, NULL))"

    columns = {
        feature.format(direction): pivot_sql(name, direction)
        for feature, name in features.items()
        for direction in ("in", "out")
    }
    return totals.groupBy("user_address", *by).agg(
        *_to_aliased_columns(**columns, balance=pivot_sql("unreceived_amount", "out"))
    )


def assemble_features(
    totals: DataFrame, degrees: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Pivot `compute_direction_totals` and join it with `compute_unique_degrees`. The null address gets all zeros."""
    pivoted = _pivot_by_direction(totals, by, DIRECTED_FEATURES)
    return fill_features(
        pivoted.join(degrees.hint("merge"), ["user_address", *by], "left"), by
    )


def _compute_regular_key_features(legs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute features for non-skewed addresses, reusing one partitioning by address for every step."""
    counterparty_window = Window.partitionBy("user_address", *by, "direction").orderBy(
        "counterparty"
    )
    is_new_counterparty = ~F.col("counterparty").eqNullSafe(
        F.lag("counterparty").over(counterparty_window)
    )
    flagged_legs = legs.repartition("user_address", *by).withColumn(
        "is_new", is_new_counterparty
    )
    totals = compute_direction_totals(
        _to_single_row_stats(flagged_legs), by, others="count_if(is_new)"
    )
    return fill_features(
        _pivot_by_direction(
            totals, by, {**DIRECTED_FEATURES, "user_unique_{}_degree": "others"}
        ),
        by,
    )


def _compute_hot_key_features(legs: DataFrame, by: Sequence[str]) -> DataFrame:
    minute_stats = _aggregate_legs_by_minute(legs, by).repartition("user_address", *by)
    pairs = (
        legs.select("user_address", *by, "direction", "counterparty")
        .dropna(subset="counterparty")
        .distinct()
    )
    return assemble_features(
        compute_direction_totals(minute_stats, by), _count_counterparties(pairs, by), by
    )


def address_features(
    transactions: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Compute one feature row per sender or receiver in each group. The ``by`` columns must not be null.

    All rows are included, even failed and duplicate ones, and addresses are compared as exact strings. ``balance`` is
    the amount sent without a receiver, not a net flow.
    """
    legs = _build_feature_legs(transactions, by)
    addresses = explode_parties(transactions, *by)
    fits_in_one_task = estimate_size_bytes(
        addresses
    ) <= ADDRESS_BYTES * get_max_task_rows(transactions.sparkSession)
    if fits_in_one_task or not (hot_keys := HotKeys(addresses, ["user_address", *by])):
        return _compute_regular_key_features(legs, by)
    sliced_legs = hot_keys.with_slices(legs)
    is_hot = F.col(SLICES) > 1
    return _compute_regular_key_features(sliced_legs.where(~is_hot), by).union(
        _compute_hot_key_features(sliced_legs.where(is_hot), by)
    )


def compute_non_null_address_features(
    transactions: DataFrame, by: Sequence[str] = ("chain",)
) -> DataFrame:
    """Compute `address_features`, excluding the null address."""
    return address_features(transactions, by).where(F.col("user_address").isNotNull())


def compute_token_features(transfers: DataFrame) -> DataFrame:
    """Compute features for every sender and receiver of each token, treating transfers as transactions."""
    return compute_non_null_address_features(
        transfers.withColumn("_id", F.lit("transfer")), ["contract_address"]
    )
