"""Pump sensor jobs: stream ingestion into a keyed store, alerts, statistics,
dated loads, data-quality checks, re-keying, and the feature transforms used
for modelling pump behaviour.

Readings are keyed by ``resid_date time`` (the row key of the readings
store). The store keeps, per row key and measure, the value of the latest
arriving reading that set it; a NULL measure writes nothing.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.ml.feature import (
    Binarizer, Bucketizer, DCT, ElementwiseProduct, IndexToString, MaxAbsScaler, MinMaxScaler,
    Normalizer, PCA, QuantileDiscretizer, StandardScaler, StringIndexer, VectorIndexer, VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType, TimestampType

from keelson.functions.binary import right_pad_bytes, sortable_long, unsortable_long
from keelson.functions.times import sensor_date, sensor_timestamp
from keelson.operators import dated
from keelson.operators.cells import composite_key_range
from keelson.operators.features import as_array, assemble, vector_stage
from keelson.operators.quality import Check, enforce, run_checks
from keelson.operators.relational import join_small_dimension, latest_by_key, latest_non_null_by_key
from keelson.session import scratch_path
from keelson.sources.tables import Tables
from keelson.streaming.runner import BatchFolders, run_available
from keelson.streaming.sources import file_stream

MEASURES = ["hz", "disp", "flo", "sedppm", "psi", "chlppm"]
LOW_PSI = 5.0

PUMP_SCHEMA = StructType([
    StructField("resourceid", StringType()),
    StructField("pump_type", StringType()),
    StructField("purchasedate", StringType()),
    StructField("dateinservice", StringType()),
    StructField("vendor", StringType()),
    StructField("longitude", FloatType()),
    StructField("latitude", FloatType()),
])

SENSOR_CSV_SCHEMA = StructType(
    [StructField("resid", StringType()), StructField("reading_date", StringType()),
     StructField("reading_time", StringType())]
    + [StructField(m, DoubleType()) for m in MEASURES])


def row_key() -> F.Column:
    """``resid_date time``, all parts verbatim."""
    return F.concat(F.col("resid"), F.lit("_"), F.col("reading_date"), F.lit(" "), F.col("reading_time"))


def key_resid(col: str = "row_key") -> F.Column:
    return F.substring_index(F.col(col), "_", 1)


def key_date_text(col: str = "row_key") -> F.Column:
    rest = F.expr(f"substring({col}, instr({col}, '_') + 1)")
    return F.substring_index(rest, " ", 1)


def key_time_text(col: str = "row_key") -> F.Column:
    rest = F.expr(f"substring({col}, instr({col}, '_') + 1)")
    return F.substring_index(rest, " ", -1)


CSV_NULL = "\\N"  # marks a NULL field, so that an empty field stays an empty string


def read_pumps_csv(spark: SparkSession, path: str, null_value: str = CSV_NULL) -> DataFrame:
    """The pump table from CSV text with a declared schema (empty fields stay empty)."""
    return spark.read.schema(PUMP_SCHEMA).option("header", "true").option("nullValue", null_value).csv(path)


def read_sensor_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                           with_arrival: bool = False):
    """Watch a folder of sensor CSV files; each line parses to the sensor schema.

    The arrival time is the file's modification time and its name is kept; in
    files ``with_arrival``, both are the last two fields of each line.
    """
    if with_arrival:
        schema = StructType(SENSOR_CSV_SCHEMA.fields + [StructField("file_name", StringType()), StructField("arrived_at", TimestampType())])
        return file_stream(spark, folder, fmt="csv", schema=schema, max_files_per_trigger=max_files_per_trigger,
                           options={"nullValue": CSV_NULL})
    stream = file_stream(spark, folder, fmt="csv", schema=SENSOR_CSV_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    return stream.select("*", F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("arrived_at"))


# --------------------------------------------------------------------------
# The readings store: data and alert families, written per micro-batch.
# --------------------------------------------------------------------------

def stored_readings(readings: DataFrame) -> DataFrame:
    """The readings store's data family: latest non-NULL value of each measure per key."""
    keyed = readings.select(row_key().alias("row_key"), "arrived_at", *MEASURES)
    return latest_non_null_by_key(keyed, ["row_key"], ["arrived_at"], MEASURES)


def psi_alerts(readings: DataFrame) -> DataFrame:
    """One alert per key that ever read psi below 5.0: the latest-arriving alerting psi."""
    low = readings.filter(F.col("psi") < LOW_PSI).select(row_key().alias("row_key"), "arrived_at", "psi")
    return latest_by_key(low, ["row_key"], ["arrived_at", "psi"], ["psi"])


def measure_versions(readings: DataFrame) -> DataFrame:
    """Readings as data-family rows: each measure with the arrival time that wrote it.

    A NULL measure has no arrival time, so it writes nothing and an earlier
    value stays visible.
    """
    cols = [row_key().alias("row_key")]
    for m in MEASURES:
        cols += [F.col(m), F.when(F.col(m).isNotNull(), F.col("arrived_at")).alias(f"{m}_at")]
    return readings.select(*cols)


def latest_measures(rows: DataFrame) -> DataFrame:
    """Per row key, each measure's latest-arriving value with its arrival time.

    Ties go to the greater value. Associative: it also merges a compacted
    snapshot with newer batches, and its output has the same columns.
    """
    aggs = []
    for m in MEASURES:
        best = F.max(F.when(F.col(f"{m}_at").isNotNull(), F.struct(F.col(f"{m}_at").alias("t"), F.col(m).alias("v"))))
        aggs += [best["v"].alias(m), best["t"].alias(f"{m}_at")]
    return rows.groupBy("row_key").agg(*aggs)


class SensorIngest:
    """Stream readings into the store: each batch writes its measures to the data
    family and its alerts to the alert family, in the same batch.

    The data family keeps each measure's arrival time next to it, so the
    store can be compacted into a snapshot of the latest values at any time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = BatchFolders(os.path.join(root, "data"))
        self.alert = BatchFolders(os.path.join(root, "alert"))
        self.checkpoint = os.path.join(root, "_checkpoint")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.data.write(measure_versions(batch), batch_id)
        self.alert.write(batch.filter(F.col("psi") < LOW_PSI)
                         .select(row_key().alias("row_key"), "arrived_at", "psi"), batch_id)
        batch.unpersist()

    def run(self, stream: DataFrame) -> "SensorIngest":
        run_available(stream, self.checkpoint, self.write_batch)
        return self

    def readings(self) -> DataFrame:
        return latest_measures(self.data.read(self.spark)).select("row_key", *MEASURES)

    def alerts(self) -> DataFrame:
        return latest_by_key(self.alert.read(self.spark), ["row_key"], ["arrived_at", "psi"], ["psi"])

    def compact(self) -> None:
        """Fold all batches of both families into snapshots of their latest values."""
        self.data.compact(self.spark, latest_measures)
        self.alert.compact(self.spark, lambda rows: latest_by_key(
            rows, ["row_key"], ["arrived_at", "psi"], ["arrived_at", "psi"]))


def _ingest(spark: SparkSession, data_dir: str, name: str) -> SensorIngest:
    tables = Tables(spark, data_dir)
    stream = file_stream(spark, tables.path("sensor_readings"))
    return SensorIngest(spark, scratch_path(spark, name)).run(stream)


def sensor_stream_ingest(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Lines of arriving CSV files streamed into the keyed store, one row per pump and minute."""
    stream = read_sensor_csv_stream(spark, csv_folder, with_arrival=True)
    return SensorIngest(spark, scratch_path(spark, "sensor_stream_ingest")).run(stream).readings()


def sensor_psi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-pressure alerts written alongside the readings, one per row key."""
    return _ingest(spark, data_dir, "sensor_psi_alerts").alerts()


def sensor_alert_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from the reading stream joined to the static pump table, kept for unknown pumps."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "sensor_alert_dispatch")
    store = BatchFolders(os.path.join(root, "dispatch"))
    pumps = tables["pumps"].select("resourceid", "pump_type", "vendor", "longitude", "latitude")
    stream = file_stream(spark, tables.path("sensor_readings"))
    alerts = stream.filter(F.col("psi") < LOW_PSI).select(
        row_key().alias("row_key"), F.col("resid"), "psi", "arrived_at")
    enriched = join_small_dimension(alerts, pumps, alerts.resid == pumps.resourceid, "left") \
        .withColumn("known_pump", F.col("resourceid").isNotNull()).drop("resourceid")
    run_available(enriched, os.path.join(root, "_checkpoint"),
                  lambda batch, batch_id: store.write(batch, batch_id))
    cols = ["resid", "psi", "pump_type", "vendor", "longitude", "latitude", "known_pump"]
    latest = latest_by_key(store.read(spark), ["row_key"], ["arrived_at", "psi"], cols)
    return latest.select("row_key", *cols)


# --------------------------------------------------------------------------
# Statistics, enrichment and reports.
# --------------------------------------------------------------------------

def daily_stats(stored: DataFrame) -> DataFrame:
    """Min, max and average of each measure per pump and day over stored readings."""
    by_day = stored.select(key_resid().alias("resid"), sensor_date(key_date_text()).alias("day"), *MEASURES)
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for m in MEASURES:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max"), F.avg(m).alias(f"{m}_avg")]
    return by_day.groupBy("resid", "day").agg(*aggs)


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per pump, written back as the stats family keyed by pump and day."""
    stats = daily_stats(stored_readings(Tables(spark, data_dir)["sensor_readings"]))
    out = scratch_path(spark, "sensor_daily_stats")
    stats.write.parquet(out)
    return spark.read.parquet(out)


def enrich_readings(readings: DataFrame, pumps: DataFrame) -> DataFrame:
    """Every reading of a known pump with the pump's attributes (inner join on the id)."""
    facts = readings.select("resid", sensor_timestamp().alias("reading_ts"), *MEASURES)
    dim = pumps.select("resourceid", "pump_type", "vendor", "purchasedate", "dateinservice",
                       "longitude", "latitude")
    joined = join_small_dimension(facts, dim, facts.resid == dim.resourceid)
    return joined.select("resid", "reading_ts", *MEASURES, "pump_type", "vendor", "purchasedate",
                         "dateinservice", "longitude", "latitude")


def sensor_orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of pump ids missing from the pump table, per unknown id."""
    tables = Tables(spark, data_dir)
    readings = tables["sensor_readings"]
    pumps = tables["pumps"].select(F.col("resourceid").alias("resid"))
    orphans = join_small_dimension(readings, pumps, "resid", "left_anti") \
        .select("resid", sensor_timestamp().alias("ts"))
    return orphans.groupBy("resid").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def pumps_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pumps that never sent a reading."""
    tables = Tables(spark, data_dir)
    # Distinct ids first, so the anti-join shuffles one row per pump id, not per reading.
    seen = tables["sensor_readings"].select(F.col("resid").alias("resourceid")).distinct()
    return tables["pumps"].join(seen, "resourceid", "left_anti").select("resourceid", "pump_type", "vendor")


def sensor_checks() -> list[Check]:
    ts = sensor_timestamp()
    return [
        Check("resid_not_null", broken=F.col("resid").isNull()),
        Check("hz_not_null", broken=F.col("hz").isNull()),
        Check("psi_not_null", broken=F.col("psi").isNull()),
        Check("psi_not_negative", broken=F.col("psi") < 0),
        Check("time_parses", broken=ts.isNull()),
        Check("resid_max_length_8", broken=F.length("resid") > 8),
    ]


def sensor_quality_checks(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Every sensor check with its failing row count; optionally fail the run on any failure.

    Row checks are one aggregation pass; the repeated-row check counts rows
    beyond the first copy with one grouping over all columns.
    """
    readings = Tables(spark, data_dir)["sensor_readings"]
    row_checks = run_checks(readings, sensor_checks())
    extra = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("failed_rows"))
    repeats = extra.select(F.lit("no_repeated_rows").alias("check_name"),
                           (F.col("failed_rows") == 0).alias("passed"), "failed_rows")
    report = row_checks.unionByName(repeats)
    report = spark.createDataFrame(report.collect(), report.schema)  # one row per check
    if fail_on_error:
        enforce(report)
    return report


def sensor_key_range_scan(spark: SparkSession, data_dir: str, start: tuple[str, dt.datetime] = ("PMP00005", dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)),
                          stop: tuple[str, dt.datetime] = ("PMP00008", dt.datetime(2025, 3, 11, tzinfo=dt.timezone.utc))) -> DataFrame:
    """Pressure readings between two keys of pump and time, the first included, the last not."""
    keyed = Tables(spark, data_dir)["sensor_readings"].select("resid", sensor_timestamp().alias("reading_ts"), "psi").filter(
        F.col("reading_ts").isNotNull())
    return composite_key_range(keyed, ["resid", "reading_ts"], start, stop)


def binary_rowkeys(readings: DataFrame) -> DataFrame:
    """Sortable binary keys: resid padded to 10 bytes, then sign-flipped epoch seconds."""
    pairs = readings.select("resid", sensor_timestamp().alias("reading_ts")) \
        .filter(F.col("resid").isNotNull() & F.col("reading_ts").isNotNull()).distinct()
    keyed = pairs.select(F.concat(right_pad_bytes(F.encode("resid", "UTF-8"), 10),
                                  sortable_long(F.unix_seconds("reading_ts"))).alias("row_key"))
    return keyed.select(
        "row_key",
        F.regexp_replace(F.decode(F.substring("row_key", 1, 10), "UTF-8"), "\u0000+$", "").alias("resid"),
        F.timestamp_seconds(unsortable_long(F.substring("row_key", 11, 8))).alias("reading_ts"))


def sensor_binary_rowkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings re-keyed by sortable binary row keys, with the decoded key parts."""
    return binary_rowkeys(Tables(spark, data_dir)["sensor_readings"])


# --------------------------------------------------------------------------
# Dated loads.
# --------------------------------------------------------------------------

def reading_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reading_ts", sensor_timestamp()).withColumn("day", F.to_date("reading_ts"))


def clean_readings(day_rows: DataFrame) -> DataFrame:
    """Whole-row repeats collapse to one; rows without a valid reading time are dropped."""
    raw_cols = [c for c in day_rows.columns if c not in ("reading_ts", "day")]
    return (day_rows.dropDuplicates(raw_cols).filter(F.col("reading_ts").isNotNull())
            .select("resid", "reading_ts", *MEASURES, "day"))


def load_sensor_day(spark: SparkSession, data_dir: str, root: str, day: dt.date | None = None) -> DataFrame:
    """Load one day of readings into ``root``/clean, archiving raw rows under ``root``/raw."""
    raw = Tables(spark, data_dir)["sensor_readings"]
    return dated.dated_load(raw, reading_day, clean_readings, os.path.join(root, "clean"),
                            os.path.join(root, "raw"), day)


def sensor_dated_load(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 3, 15)) -> DataFrame:
    """One day's cleaned readings, as written to that day's partition."""
    return load_sensor_day(spark, data_dir, scratch_path(spark, "sensor_dated_load"), day)


def backfill_sensor_days(spark: SparkSession, data_dir: str, root: str, as_of: dt.date,
                         start: dt.date | None = None) -> DataFrame:
    """Load the newest unbroken run of unloaded days before ``as_of`` into ``root``/clean."""
    raw = Tables(spark, data_dir)["sensor_readings"]
    return dated.backfill(raw, reading_day, clean_readings, os.path.join(root, "clean"), as_of, start)


# --------------------------------------------------------------------------
# Feature transforms over complete readings.
# --------------------------------------------------------------------------

def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with all six measures set."""
    stored = stored_readings(Tables(spark, data_dir)["sensor_readings"])
    return stored.dropna(subset=MEASURES)


def _scaled(spark, data_dir, stage, out="scaled") -> DataFrame:
    return vector_stage(feature_rows(spark, data_dir), MEASURES, stage, ["row_key"], out)


def sensor_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure divided by its sample standard deviation (no centring)."""
    return _scaled(spark, data_dir, StandardScaler(inputCol="features", outputCol="scaled",
                                                   withMean=False, withStd=True))


def sensor_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure rescaled to [0, 1] by its minimum and maximum."""
    return _scaled(spark, data_dir, MinMaxScaler(inputCol="features", outputCol="scaled"))


def sensor_maxabs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure divided by its largest absolute value."""
    return _scaled(spark, data_dir, MaxAbsScaler(inputCol="features", outputCol="scaled"))


def sensor_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's measure vector at unit L1 norm and unit maximum norm."""
    rows = assemble(feature_rows(spark, data_dir), MEASURES)
    rows = Normalizer(inputCol="features", outputCol="l1", p=1.0).transform(rows)
    rows = Normalizer(inputCol="features", outputCol="linf", p=float("inf")).transform(rows)
    return rows.select("row_key", as_array("l1").alias("l1"), as_array("linf").alias("linf"))


PSI_SPLITS = [-float("inf"), 0.0, 5.0, 20.0, 35.0, float("inf")]


def psi_bucket(df: DataFrame, out: str = "bucket") -> DataFrame:
    return Bucketizer(splits=PSI_SPLITS, inputCol="psi", outputCol=out).transform(df)


def sensor_psi_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure bands with open-ended outer bands."""
    return psi_bucket(feature_rows(spark, data_dir)).select("row_key", "psi", "bucket")


def sensor_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-frequency pressure bins from approximate quantiles (relative error 0.001)."""
    rows = feature_rows(spark, data_dir)
    model = QuantileDiscretizer(numBuckets=3, inputCol="psi", outputCol="bucket", relativeError=0.001).fit(rows)
    return model.transform(rows).select("row_key", "psi", "bucket")


def sensor_binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure as 1.0 above 0.5, else 0.0."""
    return vector_stage(feature_rows(spark, data_dir), MEASURES,
                        Binarizer(threshold=0.5, inputCol="features", outputCol="binary"), ["row_key"], "binary")


def sensor_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of each measure vector on the three leading principal components."""
    return vector_stage(feature_rows(spark, data_dir), MEASURES,
                        PCA(k=3, inputCol="features", outputCol="pc"), ["row_key"], "pc")


def _monomials(names: list[str], degree: int) -> list[tuple[str, tuple[int, ...]]]:
    out = []

    def walk(i, powers, total):
        if i == len(names):
            if total > 0:
                out.append(powers)
            return
        for p in range(degree - total + 1):
            walk(i + 1, powers + (p,), total + p)

    walk(0, (), 0)
    named = []
    for powers in sorted(out, key=lambda p: (sum(p), [-x for x in p])):
        parts = [n if p == 1 else f"{n}^{p}" for n, p in zip(names, powers) if p]
        named.append(("*".join(parts), powers))
    return named


POLY_VARIABLES = ["hz", "disp", "psi"]


def sensor_polynomial(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """All monomials of hz, disp and psi up to the given degree, one row per monomial."""
    rows = feature_rows(spark, data_dir)
    terms = []
    for name, powers in _monomials(POLY_VARIABLES, degree):
        value = F.lit(1.0)
        for var, p in zip(POLY_VARIABLES, powers):
            for _ in range(p):
                value = value * F.col(var)
        terms.append(F.struct(F.lit(name).alias("monomial"), value.alias("value")))
    return rows.select("row_key", F.inline(F.array(*terms)))


def sensor_dct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthonormal type-II discrete cosine transform of the six measures."""
    return vector_stage(feature_rows(spark, data_dir), MEASURES,
                        DCT(inverse=False, inputCol="features", outputCol="dct"), ["row_key"], "dct")


MEASURE_WEIGHTS = [0.0, 1.0, 2.0, 1.0, 0.5, 1.0]


def sensor_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures weighted element-wise by a fixed weight vector."""
    stage = ElementwiseProduct(scalingVec=Vectors.dense(MEASURE_WEIGHTS), inputCol="features",
                               outputCol="weighted")
    return vector_stage(feature_rows(spark, data_dir), MEASURES, stage, ["row_key"], "weighted")


def _with_time_features(rows: DataFrame) -> DataFrame:
    ts = sensor_timestamp(key_date_text(), key_time_text())
    return rows.withColumn("weekday", (F.weekday(ts) + 1).cast("double")) \
        .withColumn("hour", F.hour(ts).cast("double"))


def sensor_vector_index(spark: SparkSession, data_dir: str, max_categories: int = 10) -> DataFrame:
    """Low-cardinality positions of [hz, weekday, psi band] replaced by category indices."""
    rows = psi_bucket(_with_time_features(feature_rows(spark, data_dir)), "psi_bucket")
    assembled = assemble(rows, ["hz", "weekday", "psi_bucket"])
    model = VectorIndexer(maxCategories=max_categories, inputCol="features", outputCol="indexed").fit(assembled)
    # The model gives 0 the first index whatever its rank; here the values' order counts.
    categories = {int(i): sorted(float(v) for v in values) for i, values in dict(model.categoryMaps).items()}
    categorical = sorted(categories)
    positions = [F.array_position(F.array(*map(F.lit, categories[i])), F.col("vector")[i]).cast("double") - 1
                 if i in categories else F.col("vector")[i] for i in range(3)]
    return assembled.select("row_key", as_array("features").alias("vector")).select(
        "row_key", F.array(*positions).alias("indexed"),
        F.array(*[F.lit(i) for i in categorical]).cast("array<int>").alias("categorical"))


def pump_type_indexed(pumps: DataFrame) -> DataFrame:
    """Pump types indexed by descending frequency (ties alphabetical) and decoded back."""
    model = StringIndexer(inputCol="pump_type", outputCol="type_index",
                          stringOrderType="frequencyDesc").fit(pumps)
    indexed = model.transform(pumps)
    return IndexToString(inputCol="type_index", outputCol="type_back", labels=model.labels).transform(indexed)


def pump_type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pump types as frequency-ordered indices, with the label decoded from the index."""
    return pump_type_indexed(Tables(spark, data_dir)["pumps"]).select(
        "resourceid", "pump_type", "type_index", "type_back")


CHISQ_FEATURES = ["weekday", "hour", "type_index"]


def sensor_chisq_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorical feature most associated with low pressure (smallest chi-squared p-value)."""
    tables = Tables(spark, data_dir)
    pumps = pump_type_indexed(tables["pumps"]).select("resourceid", "type_index")
    rows = _with_time_features(feature_rows(spark, data_dir))
    rows = join_small_dimension(rows, pumps, key_resid() == pumps.resourceid)
    rows = rows.withColumn("label", F.when(F.col("psi") < LOW_PSI, 1.0).otherwise(0.0))
    assembled = assemble(rows, CHISQ_FEATURES).persist()
    test = ChiSquareTest.test(assembled, "features", "label").first()
    assembled.unpersist()
    p_values = list(test.pValues)
    best = min(range(len(p_values)), key=lambda i: (p_values[i] if not math.isnan(p_values[i]) else 2.0, i))
    name = CHISQ_FEATURES[best]
    out = assembled.select("row_key", F.lit(name).alias("selected_feature"), F.col(name).alias("value"))
    return out


def sensor_feature_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and pump location assembled, then sliced by position 0 and by names psi, latitude."""
    tables = Tables(spark, data_dir)
    pumps = tables["pumps"].select("resourceid", "longitude", "latitude")
    rows = feature_rows(spark, data_dir)
    rows = join_small_dimension(rows, pumps, key_resid() == pumps.resourceid)
    cols = MEASURES + ["longitude", "latitude"]
    assembled = assemble(rows.select("row_key", *[F.col(c).cast("double") for c in cols]), cols, "assembled")
    sliced = VectorSlicer(inputCol="assembled", outputCol="sliced", indices=[0],
                          names=["psi", "latitude"]).transform(assembled)
    return sliced.select("row_key", as_array("assembled").alias("assembled"), as_array("sliced").alias("sliced"))


# --------------------------------------------------------------------------
# Pump service calendar and the statistics warehouse load.
# --------------------------------------------------------------------------

def pump_service_months(spark: SparkSession, data_dir: str, through: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """One row per pump and month in service, from the month of ``dateinservice`` through ``through``."""
    pumps = Tables(spark, data_dir)["pumps"]
    first = F.trunc(F.try_to_date(F.col("dateinservice"), "M/d/yyyy"), "month")
    months = pumps.select("resourceid", first.alias("first")).filter(F.col("first") <= F.lit(through)) \
        .select("resourceid", "first",
                F.explode(F.sequence("first", F.lit(through), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.select("resourceid", "month_start", F.date_format("month_start", "yyyy-MM").alias("month_label"),
                         (F.col("month_start") == F.col("first")).alias("first_month"))


def sensor_pump_enrich_from(spark: SparkSession, data_dir: str, pumps: DataFrame) -> DataFrame:
    return enrich_readings(Tables(spark, data_dir)["sensor_readings"], pumps)


# --------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# --------------------------------------------------------------------------

_DUCK_KEY = "resid || '_' || reading_date || ' ' || reading_time"
_DUCK_TS = "try_strptime(reading_date || ' ' || reading_time, '%m/%d/%y %H:%M')"

_DUCK_STORED = f"""
stored AS (
  SELECT {_DUCK_KEY} AS row_key,
""" + ",\n".join(f"    arg_max({m}, (arrived_at, {m})) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in MEASURES) + """
  FROM sensor_readings GROUP BY 1)
"""

EXPECTED_SENSOR_KEY_RANGE_SCAN_SQL = """
WITH r AS (SELECT resid, try_strptime(reading_date || ' ' || reading_time, '%m/%d/%y %H:%M') AS reading_ts, psi FROM sensor_readings)
SELECT * FROM r WHERE reading_ts IS NOT NULL AND (
    resid > 'PMP00005' AND resid < 'PMP00008' OR resid = 'PMP00005' AND reading_ts >= TIMESTAMP '2025-03-10'
    OR resid = 'PMP00008' AND reading_ts < TIMESTAMP '2025-03-11')
"""

EXPECTED_SENSOR_STREAM_INGEST_SQL = "WITH " + _DUCK_STORED + " SELECT * FROM stored"

_DUCK_ALERTS = f"""
alerts AS (SELECT {_DUCK_KEY} AS row_key, any_value(resid) AS resid, arg_max(psi, (arrived_at, psi)) AS psi
           FROM sensor_readings WHERE psi < 5.0 GROUP BY 1)
"""

EXPECTED_SENSOR_PSI_ALERTS_SQL = "WITH " + _DUCK_ALERTS + " SELECT row_key, psi FROM alerts"

EXPECTED_SENSOR_ALERT_DISPATCH_SQL = "WITH " + _DUCK_ALERTS + """
SELECT a.row_key, a.resid, a.psi, p.pump_type, p.vendor, p.longitude, p.latitude,
       p.resourceid IS NOT NULL AS known_pump
FROM alerts a LEFT JOIN pumps p ON a.resid = p.resourceid
"""

EXPECTED_SENSOR_DAILY_STATS_SQL = "WITH " + _DUCK_STORED + """
SELECT split_part(row_key, '_', 1) AS resid,
       CAST(try_strptime(split_part(split_part(row_key, '_', 2), ' ', 1), '%m/%d/%y') AS DATE) AS day,
       count(*) AS n_readings,
""" + ",\n".join(f"       min({m}) AS {m}_min, max({m}) AS {m}_max, avg({m}) AS {m}_avg" for m in MEASURES) + """
FROM stored GROUP BY 1, 2
"""

EXPECTED_SENSOR_ORPHAN_READINGS_SQL = f"""
SELECT resid, count(*) AS n_rows, min({_DUCK_TS}) AS first_ts, max({_DUCK_TS}) AS last_ts
FROM sensor_readings WHERE resid NOT IN (SELECT resourceid FROM pumps) GROUP BY resid
"""

EXPECTED_PUMPS_WITHOUT_READINGS_SQL = """
SELECT resourceid, pump_type, vendor FROM pumps
WHERE resourceid NOT IN (SELECT resid FROM sensor_readings WHERE resid IS NOT NULL)
"""

EXPECTED_SENSOR_QUALITY_CHECKS_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE resid IS NULL) AS a, count(*) FILTER (WHERE hz IS NULL) AS b,
         count(*) FILTER (WHERE psi IS NULL) AS c, count(*) FILTER (WHERE psi < 0) AS d,
         count(*) FILTER (WHERE {_DUCK_TS} IS NULL) AS e, count(*) FILTER (WHERE length(resid) > 8) AS f,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS g
  FROM sensor_readings)
SELECT check_name, failed_rows = 0 AS passed, failed_rows FROM (
  SELECT 'resid_not_null' AS check_name, a AS failed_rows FROM c UNION ALL
  SELECT 'hz_not_null', b FROM c UNION ALL SELECT 'psi_not_null', c FROM c UNION ALL
  SELECT 'psi_not_negative', d FROM c UNION ALL SELECT 'time_parses', e FROM c UNION ALL
  SELECT 'resid_max_length_8', f FROM c UNION ALL SELECT 'no_repeated_rows', g FROM c)
"""

_DUCK_CLEAN = f"""
clean AS (SELECT resid, {_DUCK_TS} AS reading_ts, {", ".join(MEASURES)},
                 CAST({_DUCK_TS} AS DATE) AS day
          FROM (SELECT DISTINCT * FROM sensor_readings) WHERE {_DUCK_TS} IS NOT NULL)
"""

EXPECTED_SENSOR_DATED_LOAD_SQL = "WITH " + _DUCK_CLEAN + " SELECT * FROM clean WHERE day = DATE '2025-03-15'"

EXPECTED_SENSOR_BACKFILL_SQL = "WITH " + _DUCK_CLEAN + """
SELECT * FROM clean WHERE day BETWEEN DATE '2025-03-11' AND DATE '2025-03-31'
"""

EXPECTED_SENSOR_PUMP_ENRICH_SQL = f"""
SELECT r.resid, {_DUCK_TS} AS reading_ts, {", ".join("r." + m for m in MEASURES)},
       p.pump_type, p.vendor, p.purchasedate, p.dateinservice, p.longitude, p.latitude
FROM sensor_readings r JOIN pumps p ON r.resid = p.resourceid
"""

EXPECTED_STATS_WAREHOUSE_LOAD_SQL = "WITH " + _DUCK_STORED + """
, stats AS (
  SELECT split_part(row_key, '_', 1) AS resid,
         CAST(try_strptime(split_part(split_part(row_key, '_', 2), ' ', 1), '%m/%d/%y') AS DATE) AS day,
         count(*) AS n_readings, min(psi) AS psi_min, max(psi) AS psi_max, avg(psi) AS psi_avg
  FROM stored GROUP BY 1, 2)
SELECT * FROM stats WHERE day IS DISTINCT FROM DATE '2025-03-10'
UNION ALL SELECT 'PLACEHOLDER', DATE '2025-03-10', NULL, NULL, NULL, NULL
"""

EXPECTED_PUMP_SERVICE_MONTHS_SQL = """
WITH f AS (SELECT resourceid, date_trunc('month', CAST(try_strptime(dateinservice, '%m/%d/%Y') AS DATE)) AS first
           FROM pumps)
SELECT resourceid, CAST(m AS DATE) AS month_start, strftime(m, '%Y-%m') AS month_label, m = first AS first_month
FROM f, unnest(generate_series(first, DATE '2025-03-01', INTERVAL 1 MONTH)) AS t(m)
WHERE first IS NOT NULL
"""

EXPECTED_PUMP_TYPE_INDEX_SQL = """
WITH c AS (SELECT pump_type, count(*) AS n FROM pumps GROUP BY 1),
r AS (SELECT pump_type, CAST(row_number() OVER (ORDER BY n DESC, pump_type) - 1 AS DOUBLE) AS type_index FROM c)
SELECT p.resourceid, p.pump_type, r.type_index, p.pump_type AS type_back FROM pumps p JOIN r USING (pump_type)
"""

EXPECTED_SENSOR_PSI_BUCKETS_SQL = "WITH " + _DUCK_STORED + """
SELECT row_key, psi, CAST(CASE WHEN psi < 0 THEN 0 WHEN psi < 5 THEN 1 WHEN psi < 20 THEN 2
                               WHEN psi < 35 THEN 3 ELSE 4 END AS DOUBLE) AS bucket
FROM stored WHERE hz IS NOT NULL AND disp IS NOT NULL AND flo IS NOT NULL AND sedppm IS NOT NULL
  AND psi IS NOT NULL AND chlppm IS NOT NULL
"""

EXPECTED_SENSOR_ELEMENTWISE_SQL = "WITH " + _DUCK_STORED + """
SELECT row_key, [hz * 0.0, disp * 1.0, flo * 2.0, sedppm * 1.0, psi * 0.5, chlppm * 1.0] AS weighted
FROM stored WHERE hz IS NOT NULL AND disp IS NOT NULL AND flo IS NOT NULL AND sedppm IS NOT NULL
  AND psi IS NOT NULL AND chlppm IS NOT NULL
"""
