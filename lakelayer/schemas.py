"""Declared schemas and layouts of the landing data and the layer tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Landing readings as delivered (one NDJSON record per row, plus the arrival
# day taken from the folder name).  Column order follows the landing files.
LANDING_READINGS_DDL = (
    "device string, timestamp string, CO2_level bigint, humidity bigint, "
    "temperature bigint, received date"
)

# Declared schema of landing readings: name, type and whether a value is required.
LANDING_READINGS_DECLARED = (
    ("CO2_level", "bigint", False),
    ("device", "string", True),
    ("humidity", "bigint", False),
    ("temperature", "bigint", False),
    ("timestamp", "string", True),
    ("received", "date", True),
)

# Raw NDJSON lines of landing files, one row per physical line.
LANDING_LINES_DDL = "received date, file_name string, line_no int, line string"

# Device master files as landed.
DEVICE_FEED_DDL = "code string, type string, area string, customer string, landed date"

BRONZE_DDL = (
    "CO2_level bigint, device string, humidity bigint, temperature bigint, "
    "timestamp date, detailed_timestamp timestamp, received date"
)
SILVER_DDL = (
    "device string, CO2_level bigint, humidity bigint, temperature bigint, "
    "timestamp date, detailed_timestamp timestamp, received date"
)
GOLD_DDL = (
    "device string, humidity bigint, CO2_level bigint, temperature bigint, "
    "timestamp date, month int, detailed_timestamp timestamp, type string, "
    "area string, customer string, received date"
)
DEVICE_MASTER_DDL = "code string, type string, area string, customer string"

MEASURES = ("CO2_level", "humidity", "temperature")
READING_KEY = ("device", "detailed_timestamp")


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


@dataclass(frozen=True)
class TableSpec:
    """Schema and layout of a stored table.

    ``derived_partitions`` names the partition columns whose value is a
    function of the key, or NULL when a writer lacked it, so a keyed upsert
    can prune the target to the source's values of those columns (plus the
    NULL partition) before it looks for matches.  ``write_options`` go to the
    Parquet writer, such as ``("compression", "zstd")``.  ``sort_by`` orders the
    rows of each file, so that a filter on these columns skips most of it.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    derived_partitions: tuple[str, ...] = field(default=())
    write_options: tuple[tuple[str, str], ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return struct_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_partitions(self) -> list[str]:
        return [c for c in self.partition_by if self.schema[c].dataType.simpleString() == "string"]


BRONZE = TableSpec("bronze_samples", BRONZE_DDL, partition_by=("received",))
SILVER = TableSpec(
    "silver_samples",
    SILVER_DDL,
    partition_by=("timestamp",),
    keys=READING_KEY,
    derived_partitions=("timestamp",),
    sort_by=READING_KEY,
)
GOLD = TableSpec(
    "gold_samples_devices",
    GOLD_DDL,
    partition_by=("month", "area"),
    keys=READING_KEY,
    derived_partitions=("month",),
)
# Gold with the year kept apart, so that a load leaves the same month of other years alone.
GOLD_BY_YEAR = TableSpec(
    "gold_samples_by_year",
    GOLD_DDL.replace("month int", "year int, month int"),
    partition_by=("year", "month", "area"),
    keys=READING_KEY,
    derived_partitions=("year", "month"),
)
# Gold with the device attributes of each reading's own event day.
GOLD_AS_OF = TableSpec(
    "gold_samples_as_of",
    f"{GOLD_DDL}, state_since date",
    partition_by=("month", "area"),
    keys=READING_KEY,
    derived_partitions=("month",),
)
DEVICE_STATES = TableSpec("device_states", f"{DEVICE_MASTER_DDL}, state_since date, state_until date")
DEVICE_MASTER = TableSpec("bronze_devices", DEVICE_MASTER_DDL, keys=("code",))
