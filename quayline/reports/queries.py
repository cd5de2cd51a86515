"""Query entry points that build reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayline.reports import berths, commodities, estimates, tonnage, traffic
from quayline.sinks.stored_table import publish
from quayline.sources.tables import Tables
from quayline.storage import output_folder


def monthly_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly call counts, mean wait and mean time at berth by state, region and country.

    Calls are assigned to the month in which operations started. `area_level` identifies the rollup
    level, so a null state in the source data is not mistaken for a subtotal.
    """
    tables = Tables(spark, data_dir)
    return traffic.monthly_rollup(tables.calls, tables.durations)


def calls_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each port's monthly call count with the same month of the previous year.

    This controls for seasonality. Each call is counted once, by operation start time, and
    `growth_ratio` is null if the prior-year month had no calls.
    """
    return traffic.year_over_year(Tables(spark, data_dir).calls)


def reporting_period_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate calls by berthing month and operation start month.

    The port-call fact table uses the operation start time. This report explains where its totals
    differ from statistics based on the berthing date.
    """
    return traffic.period_shift(Tables(spark, data_dir).calls)


def wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of reported berth wait time per port and year.

    Wait times are too skewed for the mean to be representative. The 50th, 90th and 99th percentiles
    are interpolated between adjacent values, and negative waits are excluded.
    """
    tables = Tables(spark, data_dir)
    return traffic.reported_wait_percentiles(tables.calls, tables.durations)


def queue_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue length and most recent prior berthing at each ship's arrival.

    A ship is queued from arrival until berthing. Comparing the queue length with its wait time
    shows whether a delay was caused by congestion.
    """
    return traffic.arrival_queues(Tables(spark, data_dir).calls)


def port_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous intervals in which at least three ships were waiting at a port.

    Each episode has a start, an end and a peak queue length. A berthing that coincides with another
    ship's arrival does not end the episode.
    """
    return traffic.congestion_episodes(Tables(spark, data_dir).calls)


def berth_occupancy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each berth's monthly occupancy, counting overlapping stays once.

    Occupancy is the fraction of the month with at least one ship at the berth, so it never exceeds
    1. Stays that span multiple months are split at month boundaries.
    """
    return berths.monthly_occupancy(Tables(spark, data_dir).calls)


def berth_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of calls recorded at the same berth at the same time.

    An overlap indicates a shared berth or an incorrect timestamp or berth code; `overlap_seconds`
    helps distinguish these cases. Stays that only share an endpoint do not overlap.
    """
    return berths.find_double_bookings(Tables(spark, data_dir).calls)


def net_operating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's operating time net of stoppages, counting overlapping stoppages once.

    Stoppages are clipped to the operating interval, so `net_seconds` is the time available for
    cargo handling and is never negative.
    """
    tables = Tables(spark, data_dir)
    return berths.net_work_time(tables.calls, tables.stoppages)


def stoppage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stoppage causes by total downtime at each port.

    Causes are free text. Remarks after a colon are stripped, and case, spacing and accents are
    normalised so that spelling variants group together. Resent stoppages are deduplicated.
    """
    tables = Tables(spark, data_dir)
    return berths.rank_stoppage_causes(tables.calls, tables.stoppages)


def berth_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the tonnes handled per operating hour at each berth.

    Cargo is aggregated per call before the join to avoid duplicating the call's hours for every
    movement. Only calls with both hours and tonnes are included.
    """
    tables = Tables(spark, data_dir)
    return berths.productivity(tables.calls, tables.durations, tables.cargo)


def port_tonnage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross and net tonnes per port and month without double counting.

    The cargo fact table repeats a movement's gross weight for each content row; here it is counted
    once. Cargo with an unknown port or month is grouped under null so that totals reconcile.
    """
    tables = Tables(spark, data_dir)
    return tonnage.monthly_by_port(tables.cargo, tables.contents, tables.calls)


def rolling_annual_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per port with year-to-date and rolling twelve-month tonnage.

    Gaps between a port's first and last month are zero-filled, so the series can be charted and
    compared directly.
    """
    tables = Tables(spark, data_dir)
    return tonnage.rolling_by_port(tables.cargo, tables.calls)


def cargo_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cargo over every combination of year, navigation type, cargo type and direction.

    This combines the tables of a statistical yearbook in one result. `rolled_up` is a bitmask
    (8, 4, 2, 1) of the aggregated dimensions, distinguishing subtotals from nulls in the data.
    """
    return tonnage.build_cargo_cube(Tables(spark, data_dir).cargo)


def route_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly origin-destination matrix with both directions in the same row.

    Each location pair has one row per year, with the lower code first. A large imbalance suggests
    that ships return empty.
    """
    return tonnage.route_balance(Tables(spark, data_dir).cargo)


def cargo_mix_per_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cargo to one row per call, with tonnes by cargo type.

    Calls without cargo are zero-filled, so the result joins one-to-one with other per-call tables.
    """
    tables = Tables(spark, data_dir)
    return tonnage.mix_per_call(tables.calls, tables.cargo)


def top_commodities_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five commodities by net tonnes for each port and year.

    Containerised cargo is classified by its contents rather than its container type. Ties are
    broken by ascending commodity code.
    """
    tables = Tables(spark, data_dir)
    return commodities.top_per_port(tables.cargo, tables.contents, tables.calls)


def commodity_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign commodities to classes A, B and C by their cumulative share of net tonnes.

    In descending order of tonnage, class A covers the commodities needed to reach 80% of the total
    and class B those needed to reach 95%. Class C is the long tail.
    """
    tables = Tables(spark, data_dir)
    return commodities.pareto_classes(tables.cargo, tables.contents)


def commodity_port_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each commodity's tonnage is across ports.

    `concentration` is the Herfindahl index: the sum of squared port shares of net tonnes. A value
    near 1 means the trade depends almost entirely on `top_port`.
    """
    tables = Tables(spark, data_dir)
    return commodities.port_concentration(tables.cargo, tables.contents, tables.calls)


def approx_calls_per_commodity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store yearly sketches of each commodity's calls, and estimate distinct calls from them.

    Distinct counts are not additive across years, but sketches can be merged without rescanning the
    cargo table. The row with a null year holds the merged estimate.
    """
    sketches = estimates.build_call_sketches(Tables(spark, data_dir).cargo)
    stored_sketches = publish(
        sketches, output_folder(spark, output_dir, "call-sketches")
    )
    return estimates.estimate_distinct_calls(stored_sketches)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 shipment weight per cargo type and year.

    Runs in a single pass with bounded memory, regardless of group size. Only positive gross weights
    are included, and their count is exact.
    """
    return estimates.weight_quantiles(Tables(spark, data_dir).cargo)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all movements.

    A fixed-size sketch avoids counting every origin-destination pair. There are no false negatives,
    but counts are approximate and routes slightly below the threshold may be included.
    """
    return estimates.find_frequent_routes(Tables(spark, data_dir).cargo)
