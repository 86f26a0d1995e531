"""The complaint data model: source columns, statuses and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

# The columns that every extract must have, in their usual order.
COLUMNS = (
    "_id",
    "expediente",
    "fecha_ingreso",
    "anio_creacion",
    "estado_procesal",
    "razon_social",
    "nombre_comercial",
    "giro",
    "sector",
    "area_responsable",
    "estado",
    "motivo_reclamacion",
)

# The first five columns describe the case and stay in the fact table; the rest go to dimensions.
CASE_COLUMNS = COLUMNS[:5]
ATTRIBUTES = COLUMNS[5:]
TEXT_COLUMNS = ("estado_procesal", *ATTRIBUTES)

# All columns except the source identifiers.
CONTENT_COLUMNS = COLUMNS[2:]

# A record missing any of these values is incomplete.
MANDATORY_COLUMNS = ("expediente", "fecha_ingreso", "estado_procesal")

UNRESOLVED = "No Conciliada"
RESOLVED = "Conciliada"
RECEIVED = "Recibida"
OPEN_STATUSES = (RECEIVED, "En Proceso")
DECIDED_STATUSES = (RESOLVED, UNRESOLVED)
CLOSED_STATUSES = (*DECIDED_STATUSES, "Desistida", "Improcedente", "Cancelada")
KNOWN_STATUSES = (*OPEN_STATUSES, *CLOSED_STATUSES)


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: name, surrogate key and natural key attributes."""

    name: str
    id: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, *self.attributes)

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"{self.id} bigint", *(f"{name} string" for name in self.attributes)]
        )


SUPPLIER = Dimension(
    "dim_proveedor", "proveedor_id", ("razon_social", "nombre_comercial")
)
LOCATION = Dimension("dim_ubicacion", "ubicacion_id", ("estado", "area_responsable"))
CATEGORY = Dimension("dim_categoria", "categoria_id", ("giro", "sector"))
REASON = Dimension("dim_motivo", "motivo_id", ("motivo_reclamacion",))
DIMENSIONS = (SUPPLIER, LOCATION, CATEGORY, REASON)

FACT = "fact_quejas"
DIMENSION_IDS = tuple(dimension.id for dimension in DIMENSIONS)
FACT_COLUMNS = (*CASE_COLUMNS, *DIMENSION_IDS)
FACT_SCHEMA = (
    "_id bigint, expediente string, fecha_ingreso timestamp_ntz, anio_creacion bigint, "
    "estado_procesal string, " + ", ".join(f"{name} bigint" for name in DIMENSION_IDS)
)
STAR_SCHEMAS = {FACT: FACT_SCHEMA} | {
    dimension.name: dimension.schema for dimension in DIMENSIONS
}

# Each change event carries the full post-update case record, as strings.
FEED_SCHEMA = (
    "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in COLUMNS)
)

# A delivery is one CSV file; its content is null if the file was announced but never arrived.
DELIVERY_SCHEMA = "file_id bigint, file_name string, content string"


def get_dimension(attribute: str) -> Dimension:
    for dimension in DIMENSIONS:
        if attribute in dimension.attributes:
            return dimension
    raise ValueError(f"{attribute} is none of the attributes {', '.join(ATTRIBUTES)}")
