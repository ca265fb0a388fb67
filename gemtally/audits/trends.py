"""Detect aggregate-level anomalies: incorrect drop rates, distribution drift and faulty client releases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gemtally.functions.money import percent
from gemtally.functions.sql import (
    RANGE_BEFORE_CURRENT,
    aliased_exprs,
    is_in,
    over,
    union_all,
)
from gemtally.functions.times import MS_PER_HOUR, millis_between, monday_of
from gemtally.functions.validity import breaks_rules
from gemtally.model import EVENT_KINDS, EventKind, EventSelection

LATE_AFTER_HOURS = 1

# Round floating-point sums so that results do not depend on summation order.
_DECIMAL_PLACES = 6

_ENUM_FIELDS = tuple(
    dict.fromkeys(
        field for kind in EVENT_KINDS for field in kind.fields if field.symbols
    )
)
ENUM_EVENTS = EventSelection(
    EVENT_KINDS, ("event_timestamp", *(field.column for field in _ENUM_FIELDS))
)


def compute_drop_rate_fit(drops: DataFrame, drop_rates: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of drop rarities against the published rates, per listed chest type and week.

    Drops of a rarity without a positive weight are counted as impossible and excluded from the test. ``z_score`` is
    the normal approximation of the statistic (Wilson and Hilferty, 1931); values above 3 are rarely due to chance.
    """
    rarity_weights = (
        drop_rates.filter("weight_pct > 0")
        .groupBy("chest_type")
        .agg(
            *aliased_exprs(
                weights="map_from_entries(collect_list(struct(card_rarity, weight_pct)))",
                all_weight="sum(weight_pct)",
            )
        )
    )
    weekly_stats = (
        drops.filter("event_timestamp IS NOT NULL")
        .groupBy(
            "chest_type",
            *aliased_exprs(week_start=monday_of("event_timestamp")),
            "card_rarity",
        )
        .count()
        .join(rarity_weights, "chest_type")
        .selectExpr("*", "weights[card_rarity] / all_weight AS chance")
        .groupBy("chest_type", "week_start")
        .agg(
            *aliased_exprs(
                drops="sum(count)",
                tested="sum(IF(chance IS NULL, 0, count))",
                squares="sum(count / chance * count)",
                freedom="max(size(weights)) - 1",
            )
        )
    )
    chi_square = "abs(squares / nullif(tested, 0) - tested)"
    variance = "(2 / (9 * freedom))"
    z_score = f"(cbrt({chi_square} / freedom) - 1 + {variance}) / sqrt({variance})"
    return weekly_stats.selectExpr(
        "chest_type",
        "week_start",
        "drops",
        "drops - tested AS impossible_drops",
        f"round({chi_square}, {_DECIMAL_PLACES}) AS chi_square",
        "freedom AS degrees_of_freedom",
        f"IF(freedom > 0, round({z_score}, 2), NULL) AS z_score",
    )


def compute_enum_drift(events: DataFrame) -> DataFrame:
    """Measure each week's distribution drift from all prior weeks, per event kind and enum field.

    Drift is the total variation distance: the percentage of events that would have to change to match the baseline.
    It detects a symbol that disappears as well as one that spikes. Null and unknown values are grouped as one extra
    symbol. A field's first week has no baseline.
    """
    stack_args = []
    for field in _ENUM_FIELDS:
        has_field = is_in(
            "event_kind", (kind.name for kind in EVENT_KINDS if field in kind.fields)
        )
        is_valid_symbol = is_in(field.column, field.symbols)
        stack_args.append(
            f"IF({has_field}, '{field.name}', NULL), IF({is_valid_symbol}, {field.column}, '')"
        )
    series_keys = ["event_kind", "field_name"]
    counts = (
        events.filter("event_timestamp IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(_ENUM_FIELDS)}, {', '.join(stack_args)}) AS (field_name, symbol)",
        )
        .filter("field_name IS NOT NULL")
        .groupBy(
            *series_keys,
            "symbol",
            *aliased_exprs(week_start=monday_of("event_timestamp")),
        )
        .count()
    )

    def sum_prior_weeks(*keys: str) -> str:
        return (
            f"sum(count) {over(keys, ['unix_date(week_start)'], RANGE_BEFORE_CURRENT)}"
        )

    current_pct = percent("count", f"sum(count) {over([*series_keys, 'week_start'])}")
    baseline_pct = percent(
        f"coalesce({sum_prior_weeks(*series_keys, 'symbol')}, 0)",
        sum_prior_weeks(*series_keys),
    )
    return (
        counts.selectExpr("*", f"{current_pct} - {baseline_pct} AS gain")
        .groupBy(*series_keys, "week_start")
        .agg(
            *aliased_exprs(
                events="sum(count)",
                shift_pct=f"round(sum(IF(gain < 0, 0, gain)), {_DECIMAL_PLACES})",
            )
        )
    )


def compute_release_health(deliveries: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Compute the percentage of typed deliveries that fail validation or arrive late, per platform and app version."""

    def flag_deliveries(kind: EventKind, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "platform",
            "app_version",
            "player_id",
            f"{' OR '.join(breaks_rules(field, field.column) for field in kind.fields)} AS is_invalid",
            f"{millis_between('event_timestamp', 'kafka_ingested_at')} > {LATE_AFTER_HOURS * MS_PER_HOUR} AS is_late",
        )

    return (
        union_all(flag_deliveries(kind, df) for kind, df in deliveries.items())
        .groupBy("platform", "app_version")
        .agg(
            *aliased_exprs(
                deliveries="count(*)",
                players="count(DISTINCT player_id)",
                invalid_pct=percent("count_if(is_invalid)", "count(*)"),
                late_pct=percent("count_if(is_late)", "count(*)"),
            )
        )
    )
