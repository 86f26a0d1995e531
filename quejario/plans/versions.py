"""A star schema loaded from full extracts, with stable surrogate keys and point-in-time queries.

Dimensions are append-only. Each load writes the versions it closes to a separate, immutable
directory, and the current versions to one of two alternating directories. A load takes effect when
its commit marker is written, which happens last, so an interrupted load is safe to rerun.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import case_no
from quejario.functions.dates import ISO_FORMAT
from quejario.model import Dimension
from quejario.operators.cleaning import clean_rows
from quejario.operators.dimensions import get_all_members, resolve_ids
from quejario.operators.grouping import last_per_group
from quejario.plans.merge import add_members
from quejario.plans.transform import validate_extract
from quejario.session import run_concurrently
from quejario.storage import files
from quejario.storage.parquet import write_table
from quejario.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# A change to any of these columns creates a new version of the case.
TRACKED_COLUMNS = (
    "fecha_ingreso",
    "anio_creacion",
    "estado_procesal",
    *model.DIMENSION_IDS,
)


class VersionedStar:
    """Versioned tables under `root`. Load ids start at 1; concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def last_load(self) -> int:
        return max(
            map(int, files.entries(self.spark, f"{self.root}/_loads")), default=0
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return self.spark.read.schema(dimension.schema).parquet(
            f"{self.root}/{dimension.name}"
        )

    def versions(self, ended_after: int = 0) -> DataFrame:
        """Return one row per case version, with its start load, end load and end reason."""
        if not (last_load := self.last_load()):
            raise FileNotFoundError(f"no extract has been loaded into {self.root}")
        ended_paths = [
            self._ended_folder(i) for i in range(ended_after + 1, last_load + 1)
        ]
        return self.spark.read.parquet(self._current_folder(last_load), *ended_paths)

    def as_of(self, load_id: int) -> DataFrame:
        """Return the snapshot of cases after `load_id`. Versions closed by then are not read."""
        return self.versions(ended_after=load_id).where(F.col("from_load") <= load_id)

    def load(self, extract: DataFrame, date_format: str = ISO_FORMAT) -> int:
        """Load a full extract, keeping the last clean row per case, and return the load id.

        No new load is created if no case has changed. A rejected extract writes nothing.
        """
        validate_extract(extract)
        clean_df = clean_rows(extract, date_format)
        last_load = self.last_load()
        with scratch_scope(self.spark):
            members = self._extend_dimensions(clean_df)
            rows = clean_df.select(
                case_no().alias("case_no"), "pos", *model.CONTENT_COLUMNS
            )
            cases = resolve_ids(
                stage(last_per_group(rows, ["case_no"], ["pos"]), "cases"), members
            )
            incoming_df = cases.select(
                "case_no", F.lit(last_load + 1).alias("from_load"), *TRACKED_COLUMNS
            )
            current_df = self.as_of(last_load) if last_load else incoming_df.limit(0)

            metrics = Observation()
            has_ended = F.col("to_load").isNotNull()
            is_changed = has_ended | (F.col("from_load") > last_load)
            versions = _build_next_versions(current_df, incoming_df, last_load + 1)
            versions = stage(
                versions.observe(metrics, F.count_if(is_changed).alias("news")),
                "versions",
            )
            if last_load and not metrics.get["news"]:
                return last_load
            write_table(versions.where(has_ended), self._ended_folder(last_load + 1))
            write_table(versions.where(~has_ended), self._current_folder(last_load + 1))
        files.write_text_file(self.spark, f"{self.root}/_loads/{last_load + 1}", "")
        log.info(
            "load %d began or ended %d versions", last_load + 1, metrics.get["news"]
        )
        return last_load + 1

    def _extend_dimensions(self, clean_df: DataFrame) -> dict[Dimension, DataFrame]:
        all_members = stage(
            get_all_members(clean_df, F.min("pos").alias("pos")), "sightings"
        )

        def extend_dimension(dimension: Dimension) -> DataFrame:
            path = f"{self.root}/{dimension.name}"
            members = all_members.where(F.col("table_name") == dimension.name)
            if not files.exists(self.spark, path):
                null_id = F.lit(None).cast("bigint").alias(dimension.id)
                write_table(
                    members.select(null_id, *dimension.attributes).limit(0), path
                )
            return add_members(
                members, path, dimension, highest_taken=0, order_by="pos"
            )

        return run_concurrently(self.spark, extend_dimension, model.DIMENSIONS)

    def _ended_folder(self, load_id: int) -> str:
        return f"{self.root}/{model.FACT}/ended-{load_id}"

    def _current_folder(self, load_id: int) -> str:
        return f"{self.root}/{model.FACT}/current-{load_id % 2}"


def _build_next_versions(
    current_df: DataFrame, incoming_df: DataFrame, load_id: int
) -> DataFrame:
    """Return the current versions, closed if changed or removed, plus new versions (SCD Type 2)."""

    def to_version_struct(cases: DataFrame, alias: str) -> DataFrame:
        version = F.struct("from_load", F.struct(*TRACKED_COLUMNS).alias("tracked"))
        return cases.select("case_no", version.alias(alias))

    old, new = F.col("old"), F.col("new")
    is_changed = ~old["tracked"].eqNullSafe(new["tracked"])
    ended_by = F.when(new.isNull(), "removed").when(is_changed, "changed")
    versions = F.array(
        old.withField("ended_by", ended_by),
        F.when(is_changed, new.withField("ended_by", F.lit(None).cast("string"))),
    )
    return (
        to_version_struct(current_df, "old")
        .join(to_version_struct(incoming_df, "new"), "case_no", "full")
        .select("case_no", F.inline(F.array_compact(versions)))
        .withColumn("to_load", F.when(F.col("ended_by").isNotNull(), load_id))
        .select("case_no", "from_load", "to_load", "ended_by", "tracked.*")
    )
