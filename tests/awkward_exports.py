"""Generate small exports dominated by malformed data and edge cases.

All data is synthetic, including the deliberately corrupted cells and lines.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

AREAS = [
    ("01", "AA", "Alba", "North"),
    ("02", "BB", "Brisa", "North"),
    ("61", "ÇC", "Çarça", "South"),
    ("62", "DD", "Duna", "South"),
]
ENTITIES = [
    f"{prefix}{number:05d}"
    for prefix in ("01", "02", "61", "99")
    for number in range(13)
]
HOT_ENTITY = ENTITIES[1]
START_TIME = datetime(2028, 11, 30, 22, tzinfo=UTC)

LEVEL_COLUMNS = [f"proporcao_aluno_nivel_{level}" for level in range(9)]
TARGET_COLUMNS = [f"meta_alfabetizacao_{year}" for year in range(2024, 2031)]

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NA",
        " NA",
        "#N/A",
        "nan",
        "Infinity",
        "1e999",
        "55,3",
        "55%",
        "5d",
        "0x1p3",
    ),
    *(
        ".",
        "5.",
        ".5",
        "+7.25",
        "-0",
        "-1",
        "0",
        "100",
        "100.01",
        "5.5e1",
        "\xa061.125\t",
        "６０",
    ),
    'see "note",\r\nsecond line\\',
]
EDGE_CASE_YEARS = [
    None,
    "NA",
    "2024.0",
    "02024",
    " 2025",
    "2.026e3",
    "2024.5",
    "20x4",
    "2031",
    "a/b=\n",
]
EDGE_CASE_YEARS += ["-5", "1e18", str(2**63 - 1)]
EDGE_CASE_IDS = [
    None,
    "null",
    " ",
    "100001",
    "\N{EM SPACE}0100002",
    "-12",
    "+12",
    "01000011",
    "01０0001",
]
EDGE_CASE_AREAS = [None, "NA", " aa", "bb\xa0", "çc", "ZZ", ""]
NFD_SEGMENT = "Pu\N{COMBINING ACUTE ACCENT}blica"
EDGE_CASE_SEGMENTS = [
    None,
    "0",
    " 3",
    "Municipal",
    "municipal",
    "3.0",
    "Pública",
    NFD_SEGMENT,
    "NA",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def write(folder: Path, seed: int = 1) -> None:
    """Write all export tables to a folder as Parquet files."""
    for name, table in generate_tables(random.Random(seed)).items():
        pq.write_table(table, folder / f"{name}.parquet")


def generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    """Generate all export tables, keyed by name."""
    abbreviations = [area[1] for area in AREAS]
    entity_results = _results(rng, "id_municipio", ENTITIES[:-2], EDGE_CASE_IDS)
    entity_results += [
        {
            **entity_results[0],
            **dict(ano="2025", id_municipio=HOT_ENTITY, serie="2", rede="3"),
        }
    ] * 400
    entity_targets = [
        {**row, "nivel_alfabetizacao": _random_cell(rng, "3", EDGE_CASE_NUMBERS)}
        for row in _targets(
            rng, "id_municipio", ENTITIES[1:], EDGE_CASE_IDS, "Municipal"
        )
    ]
    rows_by_table = {
        "raw_entity_result": entity_results,
        "raw_area_result": _results(
            rng, "sigla_uf", abbreviations[:3], EDGE_CASE_AREAS
        ),
        "raw_entity_target": [
            _move_column_last(row, "percentual_participacao") for row in entity_targets
        ],
        "raw_area_target": _targets(
            rng, "sigla_uf", abbreviations, EDGE_CASE_AREAS, "Pública"
        ),
        "raw_national_target": _targets(rng, None, [None, None], [], "Publica"),
        "area_dim": [
            dict(zip(("codigo_uf", "sigla_uf", "nome_uf", "regiao"), a)) for a in AREAS
        ],
    }
    return {
        **{name: _make_string_table(rows) for name, rows in rows_by_table.items()},
        "result_files": _generate_result_files(rng, entity_results),
        "topic_lines": _generate_topic_lines(rng),
        "landed_updates": _generate_updates(rng),
    }


def make_event_line(**overrides: str | None) -> str:
    """Build a JSON event from valid defaults. Overrides are raw JSON text; None omits the field."""
    fields = {
        "evento_id": '"e-1"',
        "publicado_em": '"2028-12-01T10:00:00+00:00"',
        "tipo": '"nova_medicao"',
        "ano": "2028",
        "id_municipio": '"0100001"',
        "rede_codigo": "3",
        "taxa_alfabetizacao": "61.5",
        "media_portugues": "750.25",
        "origem": '"portal"',
        **overrides,
    }
    members = (f'"{name}": {text}' for name, text in fields.items() if text is not None)
    return "{" + ", ".join(members) + "}"


def _random_cell(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else str(default)


def _move_column_last(row, name):
    return {
        **{key: value for key, value in row.items() if key != name},
        name: row[name],
    }


def _make_string_table(rows):
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in rows[0]])
    )


def _results(rng, territory_column, territories, edge_case_territories):
    # Eighths are exact in binary, and give many ties, rounding midpoints and gaps on band boundaries.
    return [
        {
            "ano": _random_cell(rng, year, EDGE_CASE_YEARS),
            territory_column: _random_cell(rng, territory, edge_case_territories),
            "serie": _random_cell(rng, 2, [None, "2.0", "3", "2º"]),
            "rede": _random_cell(rng, segment, EDGE_CASE_SEGMENTS),
            "taxa_alfabetizacao": _random_cell(
                rng, _random_rate(rng), EDGE_CASE_NUMBERS
            ),
            "media_portugues": _random_cell(
                rng, rng.randint(5940, 5950) / 8, EDGE_CASE_NUMBERS
            ),
            **{
                name: _random_cell(rng, rng.randint(0, 3) * 8, ["NA", "1e1"])
                for name in LEVEL_COLUMNS
            },
        }
        for territory in territories
        for year in range(2022, 2029)
        for segment in (2, 3, 5)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]


def _random_rate(rng):
    return rng.choice([35, 50, 55, 60, 70]) + rng.choice([0, 0, 0.125, 0.375, -0.004])


def _targets(rng, territory_column, territories, edge_case_territories, segment):
    rows = []
    for territory in territories:
        for year in range(2022, 2030):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                trajectory = [rng.choice([60, 60, 60.001, 61]), 60, 60, 65, 70, 75, 80]
                measures = {
                    "taxa_alfabetizacao": _random_rate(rng),
                    **dict(zip(TARGET_COLUMNS, trajectory)),
                    "percentual_participacao": rng.choice([69.99, 70, 80, 90, 100]),
                }
                is_blank = rng.random() < 0.04
                row = {"ano": _random_cell(rng, year, EDGE_CASE_YEARS)}
                if territory_column:
                    row[territory_column] = _random_cell(
                        rng, territory, edge_case_territories
                    )
                row["rede"] = _random_cell(rng, segment, EDGE_CASE_SEGMENTS)
                for name, value in measures.items():
                    row[name] = (
                        None
                        if is_blank
                        else _random_cell(rng, value, EDGE_CASE_NUMBERS)
                    )
                rows.append(row)
    return rows


def _generate_result_files(rng, existing_rows):
    single_line_rows = [
        row
        for row in existing_rows
        if not any("\n" in (cell or "") for cell in row.values())
    ]
    csv_texts = [
        "",
        "\n\r\n",
        "ano,serie\n",
        "ano,ano,other,id_municipio\n2025,2026,x,0100003",
    ]
    for _ in range(24):
        columns = rng.sample(
            [*existing_rows[0], "observacao"], rng.choice([14, 16, 16])
        )
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "", "\N{BOM}", "\n"]))
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(columns)
        for row in rng.sample(single_line_rows, 8):
            overrides = rng.choice(
                [{}, {"taxa_alfabetizacao": "12.5"}, {"ano": "2029"}]
            )
            record = {
                **row,
                **overrides,
                "observacao": rng.choice(['a "b", c', '"', " d ", "NA"]),
            }
            cells = [record[name] for name in columns]
            writer.writerow(rng.choice([cells] * 6 + [cells[:-2], [*cells, ""]]))
        csv_texts.append(rng.choice([str, str.rstrip])(buffer.getvalue()))
    delivery_times = [START_TIME + timedelta(days=rng.randint(0, 3)) for _ in csv_texts]
    return pa.table(
        {
            "file_name": [f"late_{i:02d}.csv" for i in range(len(csv_texts))],
            "delivered_at": pa.array(delivery_times, _TIMESTAMP_TYPE),
            "csv_text": csv_texts,
        }
    )


def _generate_topic_lines(rng):
    valid = make_event_line()
    edge_case_fields = {
        "evento_id": [None, "null", '""', "17", "1.5", '{"b":1,"a":[true]}', r'"é\n"'],
        "publicado_em": [None, '"yesterday"'],
        "tipo": [None, "null", "false"],
        "ano": [None, '"2028"', "2028.0", "-3", "123456789012345678901234"],
        "id_municipio": [
            None,
            "6100001",
            "100001",
            "6100001.0",
            '" 100001 "',
            '"01000011"',
        ],
        "rede_codigo": [None, '"3"', "3.5"],
        "taxa_alfabetizacao": [
            None,
            "0",
            "100",
            "100.01",
            "-1",
            "6.15e1",
            "true",
            '" 61,5"',
            "[]",
        ],
        "media_portugues": [None, '"750"', "750", "NaN", "-Infinity"],
        "origem": [None, "null", '"NaN, }"'],
        "extra": ['{"a": 1, "a": 2}', '[{"ano": 1}]', "01", json.dumps("x" * 50_000)],
        "Ano": ["2028"],
        f"\\u{ord('a'):04x}no": ["2027"],
    }
    payloads = [
        *("", " \t", "\xa0", "5", "null", '"text"', "[]", f"[{valid}]", "{}", "{"),
        *(
            valid[:-9],
            valid + valid,
            valid + " x",
            valid + ",1",
            valid + "]",
            valid[:-1] + ",}",
        ),
        *(valid.replace('"', "'"), f" {valid}\t", "\xa0" + valid, "\N{BOM}" + valid),
        make_event_line(id_municipio='"9900001"', taxa_alfabetizacao='"50"'),
        make_event_line(id_municipio='"01０００01"', taxa_alfabetizacao='"5d"'),
        make_event_line(id_municipio='"0100001\\n"', tipo=None),
        make_event_line(id_municipio='"0100001\\n"'),
        *(
            make_event_line(**{name: text})
            for name, texts in edge_case_fields.items()
            for text in texts
        ),
        *[valid] * 60,
    ]
    rng.shuffle(payloads)
    append_times = [
        START_TIME + timedelta(days=i // 6, minutes=20 * i)
        for i in range(len(payloads))
    ]
    return pa.table(
        {
            "line_offset": [7 * i for i in range(len(payloads))],
            "appended_at": pa.array(append_times, _TIMESTAMP_TYPE),
            "payload": payloads,
        }
    )


def _generate_updates(rng):
    event_types = [
        "nova_medicao",
        "revisao_resultado",
        "atualizacao_indicador",
        "Nova_Medicao",
    ]
    delays = [0, 0, 30, 60, 90, 1440, 1470, 20_160, -30]
    rows = []
    for i in range(900):
        arrived_at = START_TIME + timedelta(minutes=30 * (i // 4), days=20 * (i // 400))
        delay = timedelta(
            minutes=rng.choice(delays), microseconds=rng.choice([0, 0, 0, 1])
        )
        rows.append(
            {
                "arrival_no": 3 * i - 50,
                "evento_id": f"e-{rng.choice([i] * 8 + [rng.randint(0, i), 0])}",
                "publicado_em": rng.choice([arrived_at - delay] * 15 + [None]),
                "tipo": rng.choice(event_types),
                "ano": rng.choice([2028] * 8 + [2023, 2024, 2031, None]),
                "id_municipio": rng.choice([HOT_ENTITY, rng.choice(ENTITIES[::5])]),
                "rede_codigo": rng.choice([3] * 8 + [2, -1, None]),
                "taxa_alfabetizacao": rng.choice(
                    [50.0, 50.0, 51.125, 52.0] * 12 + [65.0, 0.0]
                ),
                "media_portugues": rng.choice([750.0, None]),
                "origem": rng.choice(["portal", None]),
                "ingerido_em": arrived_at,
            }
        )
    for row, year in zip(rows[500:], (1, 1969, 9999)):
        row["publicado_em"] = START_TIME.replace(year=year)
    return pa.Table.from_pylist(rows)
