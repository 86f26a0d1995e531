"""Test data builders and fault injection helpers. All names and case numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quejario import model
from quejario.storage import parquet

DEFAULT_RECORD = {
    "_id": "1",
    "expediente": "E-1",
    "fecha_ingreso": "2022-01-04",
    "anio_creacion": "2022",
    "estado_procesal": "No Conciliada",
    "razon_social": "Alfa SA",
    "nombre_comercial": "Alfa",
    "giro": "Tienda",
    "sector": "Comercio",
    "area_responsable": "Centro",
    "estado": "Jalisco",
    "motivo_reclamacion": "Cobro",
}
EXTRACT_SCHEMA = "pos bigint, " + ", ".join(f"{name} string" for name in model.COLUMNS)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def extract(spark: SparkSession, *records: dict) -> DataFrame:
    """Build an extract in the given order, with each record overriding `DEFAULT_RECORD` fields."""
    rows = [
        {"pos": pos} | DEFAULT_RECORD | record for pos, record in enumerate(records, 1)
    ]
    return make_df(spark, EXTRACT_SCHEMA, rows)


def make_change(
    update_id: int, case_no: str, changed_at: str, status: str, **overrides: str | None
) -> dict:
    timestamp = datetime.fromisoformat(changed_at)
    return (
        {"update_id": update_id, "changed_at": timestamp, "received_at": timestamp}
        | DEFAULT_RECORD
        | {"_id": str(update_id), "expediente": case_no, "estado_procesal": status}
        | overrides
    )


def feed(spark: SparkSession, *changes: dict) -> DataFrame:
    return make_df(spark, model.FEED_SCHEMA, list(changes))


@contextmanager
def dying_in_a_swap(losing: Path) -> Iterator[None]:
    """Simulate a crash between removing a partition's old directory and moving in the new one."""

    def fail_swap(*_: object) -> None:
        losing.rename(losing.with_name(".spark-staging-0"))
        raise OSError("died in the swap")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="died in the swap"
    ):
        patch.setattr(parquet, "finish_swap", fail_swap)
        yield
