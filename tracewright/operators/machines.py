"""Machine capacity analyses: what is lost to removals and how capacity is distributed.

Loss figures compare capacity removed with capacity added, counted per event,
as the original study did. They are not weighted by downtime; see
:mod:`tracewright.operators.timeline` for time-weighted measures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions import count_where, pct, share_of_total, sum_or_zero
from tracewright.schema import MACHINE_REMOVE, MACHINE_UPDATE

RESOURCES = ("cpu", "memory")


def _capacity_col(resource: str) -> str:
    if resource not in RESOURCES:
        raise ValueError(f"resource must be one of {RESOURCES}, got {resource!r}")
    return f"{resource}_capacity"


def _lifecycle_aggs(resource: str, prefix: str = ""):
    """Per-machine removes, adds and first capacity for one resource.

    Rows of type UPDATE and rows where the resource is blank take no part.
    The first capacity is that of the earliest kept row by (time, event_type,
    capacity), so the result does not depend on storage order.
    """
    cap = _capacity_col(resource)
    et = F.col("event_type")
    kept = (et != MACHINE_UPDATE) & F.col(cap).isNotNull()
    earliest = F.min(F.when(kept, F.struct(F.col("time"), et, F.col(cap).alias("c"))))
    return [
        count_where(kept & (et == MACHINE_REMOVE)).alias(prefix + "removes"),
        count_where(kept & (et != MACHINE_REMOVE)).alias(prefix + "adds"),
        earliest.getField("c").alias(prefix + "capacity"),
    ]


def machine_lifecycle(machine_events: DataFrame, resource: str = "cpu") -> DataFrame:
    """Per machine: removal and addition counts and first known capacity of ``resource``.

    Output: ``machine_id, removes, adds, capacity``; one row per machine with
    at least one non-UPDATE event where the resource is known.
    """
    cap = _capacity_col(resource)
    return (machine_events
            .where((F.col("event_type") != MACHINE_UPDATE) & F.col(cap).isNotNull())
            .groupBy("machine_id")
            .agg(*_lifecycle_aggs(resource)))


def _maintenance_count(removes, adds):
    """Maintenances inferred from counts: a machine that ends up with one more
    addition than removals had every removal followed by a re-add; otherwise
    its last removal is taken to be a failure."""
    return F.when(adds == removes + 1, removes).otherwise(removes - 1)


def _loss_totals(prefix: str = "") -> list:
    removes = F.col(prefix + "removes")
    adds = F.col(prefix + "adds")
    cap = F.col(prefix + "capacity")
    m = _maintenance_count(removes, adds)
    return [
        F.coalesce(F.sum(removes), F.lit(0)).cast("bigint").alias(prefix + "removals"),
        F.coalesce(F.sum(adds), F.lit(0)).cast("bigint").alias(prefix + "additions"),
        sum_or_zero(removes * cap).alias(prefix + "lost"),
        sum_or_zero(adds * cap).alias(prefix + "added"),
        F.coalesce(F.sum(F.when(m > 0, m)), F.lit(0)).cast("bigint").alias(prefix + "maintenances"),
        sum_or_zero(F.when(m > 0, m * cap)).alias(prefix + "maintenance_lost"),
    ]


def removal_loss_totals(machine_events: DataFrame, resource: str = "cpu") -> DataFrame:
    """One row of cluster-wide removal figures for one resource.

    ``removals, additions, lost, added, maintenances, maintenance_lost``.
    Empty input gives zero counts and sums.
    """
    return machine_lifecycle(machine_events, resource).agg(*_loss_totals())


def cpu_loss_all_removals(machine_events: DataFrame) -> DataFrame:
    """CPU capacity removed against CPU capacity added, as one row.

    ``removals, additions, lost, added, loss_pct``; ``loss_pct`` is null when
    nothing was added.
    """
    t = removal_loss_totals(machine_events, "cpu")
    return t.select("removals", "additions", "lost", "added",
                    pct("lost", "added").alias("loss_pct"))


def _maintenance_loss(machine_events: DataFrame, resource: str) -> DataFrame:
    t = removal_loss_totals(machine_events, resource)
    return t.select("maintenances",
                    F.col("maintenance_lost").alias("lost"),
                    pct("maintenance_lost", "added").alias("loss_pct"))


def cpu_loss_maintenance(machine_events: DataFrame) -> DataFrame:
    """CPU capacity removed for maintenance as a share of all CPU capacity added.

    A machine's maintenances are inferred from its counts: ``removes`` if it
    has exactly one more addition than removals, else ``removes - 1``. Only
    machines with a positive count contribute. ``maintenances, lost, loss_pct``.
    """
    return _maintenance_loss(machine_events, "cpu")


def memory_loss_maintenance(machine_events: DataFrame) -> DataFrame:
    """The memory twin of :func:`cpu_loss_maintenance`."""
    return _maintenance_loss(machine_events, "memory")


def cpu_loss_failures(machine_events: DataFrame) -> DataFrame:
    """Share of added CPU capacity lost to removals that are not maintenance.

    The all-removal share minus the maintenance share; it can be negative.
    """
    t = removal_loss_totals(machine_events, "cpu")
    return t.select((pct("lost", "added") - pct("maintenance_lost", "added")).alias("loss_pct"))


def machine_removal_loss_report(machine_events: DataFrame) -> DataFrame:
    """All removal-loss percentages in one row, from one pass over the events.

    Both resources are aggregated per machine in the same shuffle, then
    summed once: ``cpu_loss_all_pct, cpu_loss_maintenance_pct,
    cpu_loss_failures_pct, memory_loss_maintenance_pct``.
    """
    per_machine = (machine_events
                   .where(F.col("event_type") != MACHINE_UPDATE)
                   .where(F.col("cpu_capacity").isNotNull() | F.col("memory_capacity").isNotNull())
                   .groupBy("machine_id")
                   .agg(*_lifecycle_aggs("cpu", "cpu_"), *_lifecycle_aggs("memory", "mem_")))
    # A machine with no kept row for one resource contributes zeros there.
    t = per_machine.agg(*_loss_totals("cpu_"), *_loss_totals("mem_"))
    cpu_all = pct("cpu_lost", "cpu_added")
    cpu_maint = pct("cpu_maintenance_lost", "cpu_added")
    return t.select(
        cpu_all.alias("cpu_loss_all_pct"),
        cpu_maint.alias("cpu_loss_maintenance_pct"),
        (cpu_all - cpu_maint).alias("cpu_loss_failures_pct"),
        pct("mem_maintenance_lost", "mem_added").alias("memory_loss_maintenance_pct"),
    )


def machine_configurations(machine_events: DataFrame) -> DataFrame:
    """Distinct (machine, CPU, memory) configurations among events with a known CPU.

    Null memory is kept as a value of its own. A machine whose capacity
    changed appears once per configuration.
    """
    return (machine_events
            .where(F.col("cpu_capacity").isNotNull())
            .select("machine_id", "cpu_capacity", "memory_capacity")
            .distinct())


def _distribution(configs: DataFrame, value_col: str) -> DataFrame:
    counts = configs.groupBy(value_col).agg(F.count(F.lit(1)).alias("machines"))
    return share_of_total(counts, "machines").select(value_col, "machines", "share_pct")


def machine_cpu_distribution(machine_events: DataFrame) -> DataFrame:
    """Configurations per exact CPU capacity value and their share of all configurations."""
    return _distribution(machine_configurations(machine_events), "cpu_capacity")


def machine_memory_distribution(machine_events: DataFrame) -> DataFrame:
    """Configurations per exact memory capacity value (null is a value) and their share."""
    return _distribution(machine_configurations(machine_events), "memory_capacity")


def machine_capacity_distribution_report(machine_events: DataFrame) -> DataFrame:
    """CPU and memory distributions of machine configurations in one table.

    ``resource, capacity, machines, share_pct``, where ``resource`` is 'cpu'
    or 'memory'. Both share the same denominator, the configuration count.
    The configurations are computed once and fanned out to both resources.
    """
    configs = machine_configurations(machine_events)
    both = configs.select(F.explode(F.array(
        F.struct(F.lit("cpu").alias("resource"), F.col("cpu_capacity").alias("capacity")),
        F.struct(F.lit("memory").alias("resource"), F.col("memory_capacity").alias("capacity")),
    )).alias("r")).select("r.resource", "r.capacity")
    counts = both.groupBy("resource", "capacity").agg(F.count(F.lit(1)).alias("machines"))
    return (share_of_total(counts, "machines", partition_by=["resource"])
            .select("resource", "capacity", "machines", "share_pct"))


def machine_failure_rate_by_platform(machine_events: DataFrame) -> DataFrame:
    """Per platform: its machines and how often they were removed.

    A machine belongs to every platform it was ever seen with. Removals are
    counted per machine first, so the per-platform step joins two per-machine
    aggregates rather than raw events.
    """
    removals = (machine_events.groupBy("machine_id")
                .agg(count_where(F.col("event_type") == MACHINE_REMOVE).alias("removals")))
    platforms = (machine_events.where(F.col("platform_id").isNotNull())
                 .select("machine_id", "platform_id").distinct())
    return (platforms.join(removals, "machine_id")
            .groupBy("platform_id")
            .agg(F.count(F.lit(1)).alias("machines"), F.sum("removals").alias("removals"))
            .withColumn("removals_per_machine", F.col("removals") / F.col("machines")))
