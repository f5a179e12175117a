"""Machine attributes and task placement constraints.

A machine's final attributes come from its attribute rows: per (machine, name)
the latest row wins, a deletion beats a value at the same time, and a deleted
pair is absent. A constraint is (operator, name, value): 0 equal text,
1 numerically less, 2 numerically greater, 3 not equal or absent (with a null
value: absent).

Constraints are counted once per distinct predicate and checked once per distinct set of
predicates, never per task and machine: tasks of a job usually share their
constraints. A set is checked against the machines that meet its rarest predicate, and only
where the counts leave it open.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import as_number
from tracewright.sources import store

EQUAL, LESS, GREATER, NOT_EQUAL = 0, 1, 2, 3
PRED = ["comparison_operator", "attribute_name", "attribute_value"]


def machine_attribute_snapshot(machine_attributes: DataFrame) -> DataFrame:
    """Current attributes of every machine after all updates and deletions.

    ``machine_id, attribute_name, attribute_value, since_time``; the value may
    be null on a pair that was set without one.
    """
    latest = F.max(F.struct(F.col("time"), F.col("attribute_deleted"),
                            F.col("attribute_value")))
    return (machine_attributes
            .groupBy("machine_id", "attribute_name").agg(latest.alias("l"))
            .where(F.col("l.attribute_deleted") != 1)
            .select("machine_id", "attribute_name",
                    F.col("l.attribute_value").alias("attribute_value"),
                    F.col("l.time").alias("since_time")))


def _machines_and_attributes(machine_events: DataFrame, machine_attributes: DataFrame):
    machines = machine_events.select("machine_id").distinct()
    snap = (machine_attribute_snapshot(machine_attributes)
            .join(machines, "machine_id", "left_semi")
            .select("machine_id", "attribute_name", "attribute_value"))
    return machines, snap


def _numeric_counts(snap: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For each (name, numeric threshold): machines whose numeric value of that
    attribute is below it and above it.

    Machines are counted per distinct value first. Values and thresholds are then
    merged and ordered per attribute name; two running sums of those counts give
    "below" and "at or below", so no threshold is paired with machines one by one.
    """
    values = (snap.select("attribute_name", as_number("attribute_value").alias("x"))
              .where(F.col("x").isNotNull())
              .groupBy("attribute_name", "x").agg(F.count(F.lit(1)).alias("is_machine"))
              .withColumn("attribute_value", F.lit(None).cast("string")))
    marks = (thresholds.select("attribute_name", "attribute_value",
                               as_number("attribute_value").alias("x"))
             .where(F.col("x").isNotNull())
             .select("attribute_name", "x", F.lit(0).cast("bigint").alias("is_machine"), "attribute_value"))
    both = values.unionByName(marks)
    by_name = Window.partitionBy("attribute_name")
    # Thresholds before equal machine values: the count stops short of them (strictly below).
    below = by_name.orderBy(F.col("x"), F.col("is_machine")).rowsBetween(
        Window.unboundedPreceding, 0)
    # Machine values before equal thresholds: the count includes them (at or below).
    at_or_below = by_name.orderBy(F.col("x"), F.col("is_machine").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    counted = both.select(
        "attribute_name", "attribute_value", "is_machine",
        F.sum("is_machine").over(below).alias("below"),
        F.sum("is_machine").over(at_or_below).alias("at_or_below"),
        F.sum("is_machine").over(by_name).alias("numeric"))
    return (counted.where(F.col("is_machine") == 0)
            .select("attribute_name", "attribute_value",
                    F.col("below").cast("bigint").alias("below"),
                    (F.col("numeric") - F.col("at_or_below")).cast("bigint").alias("above"))
            .dropDuplicates(["attribute_name", "attribute_value"]))


def _matching_machines(preds: DataFrame, snap: DataFrame, total: int) -> DataFrame:
    """How many of ``total`` machines satisfy each distinct (operator, name, value) predicate.

    The counts follow from per-(name, value) and per-name machine counts. ``machines`` of operator 3 is the
    machine total minus the machines that break it.
    """
    per_value = (snap.where(F.col("attribute_value").isNotNull())
                 .groupBy("attribute_name", "attribute_value")
                 .agg(F.count(F.lit(1)).alias("with_value")))
    per_name = snap.groupBy("attribute_name").agg(F.count(F.lit(1)).alias("with_name"))
    numeric = _numeric_counts(
        snap, preds.where(F.col("comparison_operator").isin(LESS, GREATER))
        .select("attribute_name", "attribute_value").distinct())
    op = F.col("comparison_operator")
    with_value = F.coalesce(F.col("with_value"), F.lit(0))
    with_name = F.coalesce(F.col("with_name"), F.lit(0))
    return (preds
            .join(per_value, ["attribute_name", "attribute_value"], "left")
            .join(per_name, "attribute_name", "left")
            .join(numeric, ["attribute_name", "attribute_value"], "left")
            .select(*PRED, F.when(op == EQUAL, with_value)
                    .when(op == LESS, F.coalesce(F.col("below"), F.lit(0)))
                    .when(op == GREATER, F.coalesce(F.col("above"), F.lit(0)))
                    .when(op == NOT_EQUAL,
                          F.when(F.col("attribute_value").isNull(), total - with_name)
                          .otherwise(total - with_value))
                    .cast("bigint").alias("machines")))


def constraint_matching_machines(task_constraints: DataFrame, machine_attributes: DataFrame,
                                 machine_events: DataFrame) -> DataFrame:
    """For each distinct task constraint, how many machines satisfy it.

    Counts are computed per distinct predicate, then joined back to the constraints.
    """
    machines, snap = _machines_and_attributes(machine_events, machine_attributes)
    total = machines.agg(F.count(F.lit(1))).scalar()
    constraints = task_constraints.select("job_id", "task_index", *PRED).distinct()
    counted = _matching_machines(constraints.select(*PRED).distinct(), snap, total)
    c, k = constraints.alias("c"), counted.alias("k")
    return c.join(k, [F.col(f"c.{x}").eqNullSafe(F.col(f"k.{x}")) for x in PRED]).select(
        "job_id", "task_index", *[F.col(f"c.{x}") for x in PRED], "machines")


def _satisfies(attributes, pred):
    """Whether a machine with this map of attributes satisfies a predicate."""
    op, wanted = pred["comparison_operator"], pred["attribute_value"]
    value = F.try_element_at(attributes, pred["attribute_name"])
    present = F.coalesce(F.map_contains_key(attributes, pred["attribute_name"]), F.lit(False))
    return F.coalesce(F.when(op == EQUAL, value == wanted)
                      .when(op == LESS, as_number(value) < as_number(wanted))
                      .when(op == GREATER, as_number(value) > as_number(wanted))
                      .when(op == NOT_EQUAL, F.when(wanted.isNull(), ~present).otherwise(~value.eqNullSafe(wanted))),
                      F.lit(False))


def unsatisfiable_constraint_tasks(task_constraints: DataFrame, machine_attributes: DataFrame,
                                   machine_events: DataFrame) -> DataFrame:
    """Tasks whose constraints no single machine satisfies all at once.

    Tasks are grouped by their set of distinct predicates. The number of machines that satisfy each predicate
    settles most sets: one that no machine satisfies makes its set unsatisfiable, and a set whose predicates together
    exclude fewer machines than there are is satisfiable. Any other set is checked whole against the machines that
    satisfy the rarest of its predicates with operators 0-2, found by value or by comparison. Without such a
    predicate it is checked against all machines; its predicates exclude at least as many, so that is no more work.
    """
    machines, snap = _machines_and_attributes(machine_events, machine_attributes)
    constraints = task_constraints.select("job_id", "task_index", *PRED).distinct()
    # Machines that agree on every constrained attribute are alike here, so one of them is enough.
    snap = snap.join(constraints.select("attribute_name").distinct(), "attribute_name", "left_semi")
    profiles = snap.groupBy("machine_id").agg(
        F.array_sort(F.collect_list(F.struct("attribute_name", "attribute_value"))).alias("profile"))
    profiles = store(machines.join(profiles, "machine_id", "left").select(F.coalesce("profile", F.array()).alias("profile"))
                     .distinct())
    total = profiles.count()
    attributes = F.map_from_entries("profile").alias("attributes")
    carried = profiles.select(attributes, F.explode("profile").alias("a")).select("attributes", "a.*")

    tasks = (constraints.groupBy("job_id", "task_index")
             .agg(F.array_sort(F.collect_set(F.struct(*PRED))).alias("preds")))
    members = (tasks.select("preds").distinct().select("preds", F.explode("preds").alias("p"))
               .select("preds", "p.*"))
    m, k = members.alias("m"), _matching_machines(members.select(*PRED).distinct(), carried, total).alias("k")
    found = F.coalesce("machines", F.lit(0))
    rarest = F.min(F.struct((F.col("m.comparison_operator") == NOT_EQUAL).alias("excludes"), found.alias("machines"),
                            *[F.col(f"m.{x}") for x in PRED]))
    sets = store(m.join(k, [F.col(f"m.{x}").eqNullSafe(F.col(f"k.{x}")) for x in PRED])
                 .groupBy("preds").agg(F.min(found).alias("least"), F.sum(total - found).alias("excluded"), rarest.alias("r"))
                 .where("least > 0").select("preds", "excluded", "r.*"))

    unsure = sets.where(F.col("excluded") >= total)
    one_by_one = unsure.where("excludes").select("preds").crossJoin(profiles.select(attributes))
    equal = unsure.where(F.col("comparison_operator") == EQUAL).select("preds", "attribute_name", "attribute_value").join(
        carried, ["attribute_name", "attribute_value"])
    sign = F.when(F.col("comparison_operator") == LESS, 1).otherwise(-1)
    compared = (unsure.where(F.col("comparison_operator").isin(LESS, GREATER))
                .select("preds", "attribute_name", sign.alias("sign"), as_number("attribute_value").alias("limit"))
                .join(carried.select("attributes", "attribute_name", as_number("attribute_value").alias("x")), "attribute_name")
                .where(F.col("x") * F.col("sign") < F.col("limit") * F.col("sign")))
    candidates = [part.select("preds", "attributes") for part in (one_by_one, equal, compared)]
    checked = (candidates[0].unionByName(candidates[1]).unionByName(candidates[2])
               .where(F.forall("preds", lambda pred: _satisfies(F.col("attributes"), pred))))
    satisfiable = sets.where(F.col("excluded") < total).select("preds").unionByName(checked.select("preds").distinct())
    return (tasks.join(satisfiable, "preds", "left_anti")
            .select("job_id", "task_index", F.size("preds").cast("bigint").alias("constraints")))
