"""A small edge-case dataset for tests. All values are synthetic, including the malformed ones.

The data is skewed: one case and one supplier each account for a third of the rows. It includes tied
timestamps, duplicate dimension members, orphaned foreign keys, and null and '' wherever possible.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quejario import model

NULL_LIKE_VALUES = [None, "", " ", "N/A", " NA ", "null"]
TEXT_VALUES = {
    "estado_procesal": [
        *model.KNOWN_STATUSES,
        "No Conciliada",
        "Recibida",
        "no conciliada",
    ],
    "razon_social": [
        "Compañía del Sol, S.A.",
        "COMPANIA DEL SOL SA",
        "Compan\u0303i\u0301a del Sol S.A.",
        "Compañía del Sal, S.A.",
        "Comapñía del Sol, S.A.",
        "ompañía del Sol, S.",
        "Talleres Luna y Mar",
        "Talleres Lunay Mar\u200b",
        "Straße Uno",
        "...",
    ],
    "nombre_comercial": ["Sol", "SOL", "Luna", "Talleres Luna y Mar", 'El "Faro"', "-"],
    "giro": [
        "Energía",
        "ENERGIA",
        "Taller",
        "Tienda",
        "\uff5a",
        "\U0001f641",
        "a",
        "Z",
        "~x~",
    ],
    "sector": ["Servicios", "Comercio", "comercio"],
    "area_responsable": ["Norte", "Sur", "Mesa Remota"],
    "estado": ["Sonora", "Yucatán", "YUCATAN"],
    "motivo_reclamacion": [
        "Cobro indebido",
        "Demora",
        'Dijo "no",\ny c:\\ruta\\',
        "largo " * 2000,
    ],
}
VALID_DATES = [
    "2025-07-01",
    "2025-6-30",
    "2025-3-9",
    "2026-01-31",
    "2026-02-01",
    "2024-02-29",
    "1999-12-31",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
UNPARSEABLE_DATES = [
    "0000-01-01",
    "2025-02-30",
    " 2025-07-01",
    "2025-07-01\n",
    "2025-07-01T23:59:59",
    "2025-07-01 24:00:00",
    "31/12/2024",
    "12/31/2024",
    "2024/2/3",
    "2024-02",
    "٢٠٢٤-01-01",
]
VALID_NUMBERS = [
    "2025",
    "2025.0",
    "\u00a0+2025.00\t",
    "2024",
    "-7",
    "9" * 18,
    None,
    "NaN",
]
INVALID_NUMBERS = ["2025.5", "9" * 19, "2e3", " ", "20 25", "dos mil"]


def build(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    raw_extract = _generate_extract(rng, 600)
    next_extract = _generate_extract(rng, 300)
    for record in raw_extract:
        record["notas"] = rng.choice([None, "N/A", " nota "])
    return {
        "quejas_raw": pa.Table.from_pylist(raw_extract),
        "quejas_next": pa.Table.from_pylist(next_extract),
        "quejas_feed": pa.Table.from_pylist(_generate_change_feed(rng, 700)),
        "csv_files": pa.Table.from_pylist(_generate_deliveries(rng, 60)),
        "wh_fact_quejas": pa.Table.from_pylist(_generate_facts(rng, 900)),
    } | {
        f"wh_{dim.name}": pa.Table.from_pylist(_generate_dimension_rows(rng, dim))
        for dim in model.DIMENSIONS
    }


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _add_noise(rng: random.Random, values: list[str]) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(NULL_LIKE_VALUES)
    value = values[0] if rng.random() < 0.3 else rng.choice(values)
    return rng.choice(["{}"] * 8 + ["\u3000{}\x1f", "\t{}\u2028 "]).format(value)


def _random_case_id(rng: random.Random) -> str:
    return rng.choice(
        ["E-1", " E-1", f"E-{rng.randrange(150)}", f"E-{rng.randrange(150)}", "e-1"]
    )


def _generate_record(rng: random.Random, bad_years: float = 0.0) -> dict:
    return {
        "_id": rng.choice(
            [str(rng.randrange(900)), rng.choice(VALID_NUMBERS + INVALID_NUMBERS)]
        ),
        "expediente": _add_noise(rng, [_random_case_id(rng)]),
        "fecha_ingreso": rng.choice(
            VALID_DATES * 4 + UNPARSEABLE_DATES + NULL_LIKE_VALUES[:4]
        ),
        "anio_creacion": rng.choice(
            INVALID_NUMBERS if rng.random() < bad_years else VALID_NUMBERS
        ),
    } | {name: _add_noise(rng, TEXT_VALUES[name]) for name in model.TEXT_COLUMNS}


def _generate_extract(rng: random.Random, size: int) -> list[dict]:
    records = [_generate_record(rng) for _ in range(size)]
    records += rng.choices(records, k=size // 10)
    records.append(_generate_record(rng, bad_years=1) | {"expediente": None})
    positions = rng.sample(range(-(2**61), 2**61), len(records))
    return [{"pos": pos} | record for pos, record in zip(positions, records)]


def _generate_change_feed(rng: random.Random, size: int) -> list[dict]:
    changes = []
    for update_id in rng.sample(range(10 * size), size):
        changed_at = datetime(2022, 12, 27) + timedelta(
            days=5 * rng.randrange(27),
            microseconds=rng.choice([0, 0, 1, 1_800_000_000]),
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 72, 72, 400]), microseconds=rng.randrange(2)
        )
        record = _generate_record(rng, bad_years=0.05)
        record["fecha_ingreso"] = rng.choice(
            [record["fecha_ingreso"], "2023-01-20", "2022-3-13"]
        )
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        changes.append({"update_id": update_id} | timestamps | record)
    changes += rng.choices(changes, k=size // 5)
    return rng.sample(changes, len(changes))


def _generate_deliveries(rng: random.Random, size: int) -> list[dict]:
    def to_csv_line(values: list[str | None]) -> str:
        return ",".join(
            '"' + (value or "").replace('"', '""') + '"' for value in values
        )

    deliveries = []
    for file_id in rng.sample(range(5000), size):
        header = rng.sample(model.COLUMNS, rng.choice([12] * 7 + [10]))
        header += rng.choice([[], [], ["canal"], ["GIRO", "pos", ""], ["estado"]])
        records = [
            _generate_record(rng, bad_years=0.02)
            for _ in range(rng.choice([0, 1, 5, 20]))
        ]
        lines = [to_csv_line(header)] + [
            to_csv_line(
                [record.get(name, "x") for name in header][: rng.choice([99] * 9 + [6])]
            )
            for record in records
        ]
        content = rng.choice(["", "\ufeff", " \t\n"]) + rng.choice(
            ["\n", "\r\n", "\r"]
        ).join(lines)
        invalid_contents = [
            None,
            "",
            "\ufeff\n \n",
            content + '\n"cut',
            content + "\n" + "," * 20,
        ]
        content = rng.choice(invalid_contents + [content] * 15)
        name = f"{file_id % 7}.csv"
        deliveries.append({"file_id": file_id, "file_name": name, "content": content})
    return deliveries


def _generate_dimension_rows(
    rng: random.Random, dimension: model.Dimension
) -> list[dict]:
    return [
        {dimension.id: member_id}
        | {
            name: rng.choice([None, "", *TEXT_VALUES[name]])
            for name in dimension.attributes
        }
        for member_id in rng.sample(range(1, 30), 24)
    ]


def _generate_facts(rng: random.Random, size: int) -> list[dict]:
    def random_filing_time() -> datetime | None:
        typical = datetime(2018, 1, 1) + timedelta(
            days=rng.randrange(1900), hours=rng.randrange(24)
        )
        edge_cases = [
            None,
            datetime(1900, 1, 1),
            datetime(2022, 3, 13),
            datetime(2022, 12, 1),
        ]
        return rng.choice([typical] * 12 + edge_cases)

    facts = [
        {
            "_id": rng.choice([None, rng.randrange(size)]),
            "expediente": rng.choice(
                [_random_case_id(rng), f"F-{rng.randrange(size)}", " "]
            ),
            "fecha_ingreso": random_filing_time(),
            "anio_creacion": rng.choice([None, 2022]),
            "estado_procesal": rng.choice(
                ["", *TEXT_VALUES["estado_procesal"], *model.DECIDED_STATUSES]
            ),
        }
        | {
            name: rng.choice([7, *rng.choices(range(3, 33), k=2)])
            for name in model.DIMENSION_IDS
        }
        for _ in range(size)
    ]
    return facts + rng.choices(facts, k=size // 10)
