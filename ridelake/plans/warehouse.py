"""The trip warehouse: staging, zone dimension, trip fact and revenue mart.

Data flow::

    green_trips_raw  -> green_trips_staging  --+
    yellow_trips_raw -> yellow_trips_staging --+-> trip_fact_build -> monthly_zone_revenue
    zone_lookup      -> zone_seed_load -> zone_dimension --+

Staging drops trips without a vendor, keeps one row per vendor and
pickup time under a total order (so the survivor never depends on input
order or partitioning), casts codes to whole numbers and money to exact
decimals, and adds the trip key and payment label. The fact stacks both
services and attaches zone names for trips in known zones. The mart sums
money per pickup zone name, month and service.

Expected shuffles: one per service for the dedupe (with a partial group
limit before it), none for the zone joins (the dimension is broadcast
after a size check) and one for the mart (with partial aggregation).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import (MONEY, month_of, payment_label, replace_text, surrogate_key,
                                time_text, to_money, to_ts, whole_number)
from ridelake.operators import quality
from ridelake.operators.relational import dedupe, join_dimension_roles, sort_keys
from ridelake.session import new_run_dir
from ridelake.sinks.tables import create_table_as, create_view
from ridelake.sources.tables import SourceTables

#: The eight money columns of a trip, in model order.
MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount")

#: Raw columns that decide which duplicate survives, before all others.
DEDUPE_ORDER = ("PULocationID", "DOLocationID", "payment_type", "fare_amount", "trip_distance")

#: Columns of a staged trip, in order.
STAGING_COLUMNS = ("tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
                   "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                   "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
                   "payment_type_description")

#: Columns of the trip fact, in order.
FACT_COLUMNS = ("tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
                "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
                "dropoff_zone", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                "passenger_count", "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
                "payment_type_description")

#: Accepted payment type codes.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

#: Boroughs whose zones the fact build leaves out.
UNKNOWN_BOROUGH = "Unknown"


@dataclass(frozen=True)
class StagingSpec:
    """How one service's raw columns map onto the staged trip."""

    name: str
    service_type: str
    pickup: str
    dropoff: str
    #: Columns fixed for the service: name -> (value, type).
    constants: dict = field(default_factory=dict)

    def constant(self, name: str):
        value, dtype = self.constants[name]
        return F.lit(value).cast(dtype)


GREEN = StagingSpec("green_trips_staging", "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
YELLOW = StagingSpec("yellow_trips_staging", "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     constants={"trip_type": (1, T.LongType()), "ehail_fee": (0, MONEY)})


def surviving_trips(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """The raw trips that staging keeps, with their raw columns.

    The survivor of a key is the least row under a total order, so the
    survivors of survivors and new rows are those of all rows together.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    pickup = to_ts(spec.pickup, types[spec.pickup])
    kept = raw.where(F.col("VendorID").isNotNull()).withColumn("_pickup_ts", pickup)
    return dedupe(kept, ["VendorID", "_pickup_ts"], sort_keys(raw, DEDUPE_ORDER)).drop("_pickup_ts")


def typed_trips(survivors: DataFrame, spec: StagingSpec) -> DataFrame:
    """Staged columns of raw trips that survived (see :func:`surviving_trips`)."""
    types = {f.name: f.dataType for f in survivors.schema.fields}

    def whole(name: str):
        return whole_number(name, types[name])

    pickup = to_ts(spec.pickup, types[spec.pickup])
    vendor = whole("VendorID")
    code = F.coalesce(whole("payment_type"), F.lit(0).cast("bigint"))
    cols = {
        "tripid": surrogate_key(vendor, time_text(pickup)),
        "vendorid": vendor,
        "ratecodeid": whole("RatecodeID"),
        "pickup_locationid": whole("PULocationID"),
        "dropoff_locationid": whole("DOLocationID"),
        "pickup_datetime": pickup,
        "dropoff_datetime": to_ts(spec.dropoff, types[spec.dropoff]),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": whole("passenger_count"),
        "trip_distance": to_money("trip_distance"),
        "trip_type": spec.constant("trip_type") if "trip_type" in spec.constants else whole("trip_type"),
    }
    for m in MONEY_COLUMNS:
        cols[m] = spec.constant(m) if m in spec.constants else to_money(m)
    cols["payment_type"] = code
    cols["payment_type_description"] = payment_label(code)
    return survivors.select(*[expr.alias(name) for name, expr in cols.items()])


def stage_trips(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Stage raw trips of one service (see the module docstring)."""
    return typed_trips(surviving_trips(raw, spec), spec)


def load_zone_seed(seed: DataFrame) -> DataFrame:
    """Typed zones: the id as a whole number, names copied byte for byte."""
    types = {f.name: f.dataType for f in seed.schema.fields}
    return seed.select(whole_number("locationid", types["locationid"]).alias("locationid"),
                       F.col("borough").cast("string"), F.col("zone").cast("string"),
                       F.col("service_zone").cast("string"))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zones with the ``Boro`` service zone renamed to ``Green``."""
    return zones.select("locationid", "borough", "zone",
                        replace_text("service_zone", "Boro", "Green").alias("service_zone"))


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Stack both services and keep trips whose two zones are known.

    The key of the fact is ``(service_type, tripid)``: the trip key omits
    the service, so it may occur once per service, and no dedupe runs
    after the union.
    """
    trips = (green.withColumn("service_type", F.lit(GREEN.service_type))
             .unionByName(yellow.withColumn("service_type", F.lit(YELLOW.service_type))))
    known = zones.where(~F.col("borough").eqNullSafe(UNKNOWN_BOROUGH))
    joined = join_dimension_roles(
        trips, known, "locationid",
        {"pickup_locationid": "pickup_", "dropoff_locationid": "dropoff_"},
        ["borough", "zone"])
    return joined.select(*FACT_COLUMNS)


def revenue_mart(fact: DataFrame) -> DataFrame:
    """Money sums, trip count and averages per pickup zone name, month and service."""
    sums = {
        "revenue_monthly_fare": "fare_amount",
        "revenue_monthly_extra": "extra",
        "revenue_monthly_mta_tax": "mta_tax",
        "revenue_monthly_tip_amount": "tip_amount",
        "revenue_monthly_tolls_amount": "tolls_amount",
        "revenue_monthly_ehail_fee": "ehail_fee",
        "revenue_monthly_improvement_surcharge": "improvement_surcharge",
        "revenue_monthly_total_amount": "total_amount",
    }
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                         month_of("pickup_datetime").alias("revenue_month"),
                         F.col("service_type"))
                .agg(*[F.sum(src).cast(MONEY).alias(name) for name, src in sums.items()],
                     F.count("tripid").alias("total_monthly_trips"),
                     F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
                     (F.sum("trip_distance").cast("double") / F.count("trip_distance"))
                     .alias("avg_monthly_trip_distance")))


def quarterly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per service and quarter, and its growth over the same quarter of the year before.

    The window takes exactly the quarter four back. Where that quarter has
    no trips the growth is NULL; an older one never stands in for it.
    """
    start = F.trunc(F.to_date("pickup_datetime"), "quarter")
    totals = fact.groupBy("service_type", start.alias("quarter")).agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
    number = F.year("quarter") * 4 + F.quarter("quarter")
    year_before = Window.partitionBy("service_type").orderBy(number).rangeBetween(-4, -4)
    before = F.col("revenue_year_before")
    return (totals.withColumn("revenue_year_before", F.max("revenue").over(year_before))
            .withColumn("growth", F.when(before != 0, (F.col("revenue") - before).cast("double") / before.cast("double"))))


def cap_for_test_run(staged: DataFrame, rows: int = 100) -> DataFrame:
    """The ``rows`` staged trips with the smallest trip keys (a test-run build)."""
    return staged.orderBy(F.col("tripid").asc_nulls_last()).limit(rows)


# ---------------------------------------------------------------------------
# Data tests
# ---------------------------------------------------------------------------

#: The declared data tests: (model, column, test, severity).
DATA_TESTS = (
    ("green_trips_staging", "tripid", "unique", "warn"),
    ("green_trips_staging", "tripid", "not_null", "warn"),
    ("green_trips_staging", "pickup_locationid", "relationships", "warn"),
    ("green_trips_staging", "dropoff_locationid", "relationships", "error"),
    ("green_trips_staging", "payment_type", "accepted_values", "warn"),
    ("yellow_trips_staging", "tripid", "unique", "warn"),
    ("yellow_trips_staging", "tripid", "not_null", "warn"),
    ("yellow_trips_staging", "pickup_locationid", "relationships", "warn"),
    ("yellow_trips_staging", "dropoff_locationid", "relationships", "warn"),
    ("yellow_trips_staging", "payment_type", "accepted_values", "warn"),
    ("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"),
)


def staging_test_counts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Failure counts of the five staging tests, one row per test."""
    return quality.check_counts(staged, [
        quality.Unique("tripid"),
        quality.NotNull("tripid"),
        quality.Relationship("pickup_locationid", zones, "locationid"),
        quality.Relationship("dropoff_locationid", zones, "locationid"),
        quality.AcceptedValues("payment_type", ACCEPTED_PAYMENT_TYPES),
    ])


def mart_test_counts(mart: DataFrame) -> DataFrame:
    return quality.check_counts(mart, [quality.NotNull("revenue_monthly_total_amount")])


def with_severity(counts: DataFrame, model: str) -> DataFrame:
    """Attach model, severity and status to per-test failure counts."""
    sev = {(c, t): s for m, c, t, s in DATA_TESTS if m == model}
    sev_expr = None
    for (c, t), s in sev.items():
        cond = (F.col("column_name") == c) & (F.col("test") == t)
        sev_expr = F.when(cond, s) if sev_expr is None else sev_expr.when(cond, s)
    return (counts.withColumn("model", F.lit(model))
                  .withColumn("severity", sev_expr.otherwise("warn"))
                  .withColumn("status", F.when(F.col("failures") == 0, "pass")
                                         .otherwise(F.col("severity")))
                  .select("model", "column_name", "test", "failures", "severity", "status"))


# ---------------------------------------------------------------------------
# The warehouse as a set of written tables
# ---------------------------------------------------------------------------

class Warehouse:
    """Builds the models of one data set into a destination folder.

    Every model is written once (tables) or published once (views over
    written staging data) and read back, so later models and tests start
    from stored data rather than recomputing the lineage.
    """

    def __init__(self, spark: SparkSession, sources: SourceTables, dest: str,
                 test_run: bool = False):
        self.spark = spark
        self.sources = sources
        self.dest = dest.rstrip("/")
        self.test_run = test_run
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def zones(self) -> DataFrame:
        return self._once("zone_seed_load", lambda: create_table_as(
            load_zone_seed(self.sources.zones), f"{self.dest}/zones"))

    def _staging(self, spec: StagingSpec, raw: DataFrame) -> DataFrame:
        def build():
            staged = stage_trips(raw, spec)
            if self.test_run:
                staged = cap_for_test_run(staged)
            stored = create_table_as(staged, f"{self.dest}/{spec.name}")
            return create_view(stored, spec.name)
        return self._once(spec.name, build)

    def green_staging(self) -> DataFrame:
        return self._staging(GREEN, self.sources.green)

    def yellow_staging(self) -> DataFrame:
        return self._staging(YELLOW, self.sources.yellow)

    def dimension(self) -> DataFrame:
        return self._once("zone_dimension", lambda: create_table_as(
            zone_dimension(self.zones()), f"{self.dest}/dim_zones"))

    def fact(self) -> DataFrame:
        return self._once("trip_fact_build", lambda: create_table_as(
            fact_trips(self.green_staging(), self.yellow_staging(), self.dimension()),
            f"{self.dest}/fact_trips"))

    def mart(self) -> DataFrame:
        return self._once("monthly_zone_revenue", lambda: create_table_as(
            revenue_mart(self.fact()), f"{self.dest}/dm_monthly_zone_revenue"))

    def tests_for(self, model: str) -> DataFrame:
        if model == GREEN.name:
            counts = staging_test_counts(self.green_staging(), self.zones())
        elif model == YELLOW.name:
            counts = staging_test_counts(self.yellow_staging(), self.zones())
        else:
            counts = mart_test_counts(self.mart())
        return with_severity(counts, model)

    def data_tests(self) -> DataFrame:
        parts = [self.tests_for(m) for m in (GREEN.name, YELLOW.name, "monthly_zone_revenue")]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def build(self) -> DataFrame:
        """Run every node in order, skipping nodes downstream of an error-level failure.

        Only the per-test failure counts come back to the driver; they
        decide which nodes run.
        """
        upstream = {
            "zone_seed_load": [],
            GREEN.name: [],
            YELLOW.name: [],
            "zone_dimension": ["zone_seed_load"],
            "trip_fact_build": [GREEN.name, YELLOW.name, "zone_dimension"],
            "monthly_zone_revenue": ["trip_fact_build"],
        }
        builders = {
            "zone_seed_load": self.zones,
            GREEN.name: self.green_staging,
            YELLOW.name: self.yellow_staging,
            "zone_dimension": self.dimension,
            "trip_fact_build": self.fact,
            "monthly_zone_revenue": self.mart,
        }
        tested = {m for m, *_ in DATA_TESTS}
        blocked: set[str] = set()
        rows: list[tuple] = []
        for node, parents in upstream.items():
            kind = "seed" if node == "zone_seed_load" else "model"
            if any(p in blocked for p in parents):
                blocked.add(node)
                rows.append((kind, node, "skipped", None))
                rows.extend(("test", f"{m}.{c}.{t}", "skipped", None)
                            for m, c, t, _ in DATA_TESTS if m == node)
                continue
            builders[node]()
            rows.append((kind, node, "success", None))
            if node in tested:
                results = {(r["column_name"], r["test"]): r
                           for r in self.tests_for(node).collect()}
                for m, c, t, _ in DATA_TESTS:
                    if m != node:
                        continue
                    r = results[(c, t)]
                    rows.append(("test", f"{m}.{c}.{t}", r["status"], int(r["failures"])))
                    if r["status"] == "error":
                        blocked.add(node)
        schema = T.StructType([T.StructField("kind", T.StringType()),
                               T.StructField("name", T.StringType()),
                               T.StructField("status", T.StringType()),
                               T.StructField("failures", T.LongType())])
        return self.spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Jobs over a data set folder
# ---------------------------------------------------------------------------

def _warehouse(spark: SparkSession, source_dir: str, job: str, test_run: bool = False) -> Warehouse:
    return Warehouse(spark, SourceTables(spark, source_dir), new_run_dir(spark, job), test_run)


def zone_seed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the zone seed into a typed zones table."""
    return _warehouse(spark, source_dir, "zone_seed_load").zones()


def zone_dimension_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the zone dimension (``Boro`` service zones renamed to ``Green``)."""
    return _warehouse(spark, source_dir, "zone_dimension").dimension()


def green_trips_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw green trips and publish them as a view."""
    return _warehouse(spark, source_dir, "green_trips_staging").green_staging()


def yellow_trips_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw yellow trips and publish them as a view."""
    return _warehouse(spark, source_dir, "yellow_trips_staging").yellow_staging()


def trip_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the trip fact table."""
    return _warehouse(spark, source_dir, "trip_fact_build").fact()


def monthly_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact, then the monthly revenue mart, and return the mart."""
    return _warehouse(spark, source_dir, "monthly_zone_revenue").mart()


def quarterly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue per service with its growth over a year."""
    return quarterly_growth(_warehouse(spark, source_dir, "quarterly_revenue_growth").fact())


def warehouse_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven declared data tests with failure counts and severity."""
    return _warehouse(spark, source_dir, "warehouse_data_tests").data_tests()


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full build with tests, skipping nodes downstream of an error."""
    return _warehouse(spark, source_dir, "warehouse_build").build()


def warehouse_test_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact built from staging capped at 100 rows per service."""
    fact = _warehouse(spark, source_dir, "warehouse_test_run", test_run=True).fact()
    return fact.select("tripid", "service_type", "pickup_locationid", "dropoff_locationid",
                       "pickup_zone", "dropoff_zone", "pickup_datetime", "total_amount")


def fact_tripid_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip keys held by more than one fact row, with how many services share them."""
    fact = _warehouse(spark, source_dir, "fact_tripid_collisions").fact()
    return (fact.groupBy("tripid")
                .agg(F.count(F.lit(1)).alias("fact_rows"),
                     F.count_distinct("service_type").alias("services"))
                .where(F.col("fact_rows") > 1))


def _both_stagings(wh: Warehouse) -> DataFrame:
    return (wh.green_staging().withColumn("service_type", F.lit(GREEN.service_type))
            .unionByName(wh.yellow_staging().withColumn("service_type", F.lit(YELLOW.service_type))))


def staged_location_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows of the relationship tests: one row per trip and failing id column."""
    wh = _warehouse(spark, source_dir, "staged_location_orphans")
    staged = _both_stagings(wh)
    zones = wh.zones()
    parts = []
    for column in ("pickup_locationid", "dropoff_locationid"):
        failing = quality.relationship_failures(staged, column, zones, "locationid")
        parts.append(failing.select("service_type", "tripid", F.lit(column).alias("column_name"),
                                    F.col(column).alias("locationid")))
    return parts[0].unionByName(parts[1])


def staged_payment_type_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips per service and payment code outside the accepted codes."""
    staged = _both_stagings(_warehouse(spark, source_dir, "staged_payment_type_rejects"))
    return (quality.accepted_values_failures(staged, "payment_type", ACCEPTED_PAYMENT_TYPES)
            .groupBy("service_type", "payment_type").agg(F.count(F.lit(1)).alias("rows")))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the mart's money totals per service equal the fact's totals.

    One row per service and money column: both totals and whether they
    agree (NULL totals count as zero). A mismatch means the mart lost or
    double-counted trips.
    """
    wh = _warehouse(spark, source_dir, "revenue_reconciliation")
    fact, mart = wh.fact(), wh.mart()
    names = {m: f"revenue_monthly_{'fare' if m == 'fare_amount' else m}" for m in MONEY_COLUMNS}
    fact_totals = fact.groupBy("service_type").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in MONEY_COLUMNS])
    mart_totals = mart.groupBy("service_type").agg(
        *[F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias(m) for m, col in names.items()])
    stack = ", ".join(f"'{m}', `{m}`" for m in MONEY_COLUMNS)
    long_fact = fact_totals.selectExpr("service_type", f"stack({len(MONEY_COLUMNS)}, {stack}) AS (column_name, fact_total)")
    long_mart = mart_totals.selectExpr("service_type", f"stack({len(MONEY_COLUMNS)}, {stack}) AS (column_name, mart_total)")
    return (long_fact.join(long_mart, ["service_type", "column_name"], "full")
            .select("service_type", "column_name", "fact_total", "mart_total",
                    F.col("fact_total").eqNullSafe(F.col("mart_total")).alias("matches")))
