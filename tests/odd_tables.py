"""Small test tables full of edge cases: ties, nulls, duplicates, malformed values, corrupt files.

All data is synthetic, including the deliberately corrupted text and archives.
Values are sampled from short lists, so that keys and timestamps collide frequently.
"""

import gzip
import random
import zipfile
from datetime import datetime, timedelta

from quayline import schemas
from tests.support import tar_bytes, zip_bytes

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"

# These two sort one way by code point and the other way in UTF-16.
FULLWIDTH = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
SHIP = "\N{SHIP}"

# In the test session's time zone, a DST transition skips the first hour of this day.
DST_GAP_START = datetime(2023, 9, 3)

SINGLE_LINE_TEXTS = [
    *[
        None,
        "",
        " ",
        "São Brás",
        "são brás",
        " São Brás ",
        "a;b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
    ],
    *["N/A", " N/A", "NULL", "Valor Discrepante", "valor discrepante"],
    *[FULLWIDTH, SHIP, "#1", "a\rb"],
]
TEXTS = [*SINGLE_LINE_TEXTS, "two\nlines", "ends\r\n"]
NUMBERS = [
    *[
        "1",
        "2,5",
        "2,50",
        "0,016667",
        "1,016666",
        "24",
        "48",
        "100,125",
        "007",
        "30000,000001",
    ]
    * 3,
    *[None, "", "0", "-3,5", "1.5", " 1", "1,", "1,1234567", "1\n"],
    *["N/A", "Valor Discrepante", "٣"],
]
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "N/A",
        "31/02/2023 10:00:00",
        "5/3/2023 10:00:00",
        "01/01/2023 24:00:00",
    ],
    *["01/01/2023 23:59:60", "2023-01-01 10:00:00"],
    *[" 01/01/2023 10:00:00", "01/01/2023 10:00:00\n"],
]
CAUSES = [
    *["Chuva", " chuva", "CHUVA: forte: muito", f"{NBSP}Chuva{NBSP}"],
    *["Maré", "MARE\N{COMBINING ACUTE ACCENT}"],
    *[None, "N/A", "N/A: x", ": só nota", "Valor Discrepante", "Unknown", "\tChuva"],
]
PLACES = [None, "", "A", "B", "C", "a", "1:2", FULLWIDTH, SHIP]
COMMODITIES = [None, "", "0201", "201", "0901", "1701", "2601", "22G1", FULLWIDTH, SHIP]
VALUES_BY_COLUMN = {
    "cdtup": [None, "", "P1", "P1", "P1", "P1", "P2", "P2", FULLWIDTH, SHIP],
    "id_berco": [
        None,
        "",
        "B1",
        "B1",
        "B1",
        *(f"B{number}" for number in range(2, 30)),
        SHIP,
    ],
    "motivo": CAUSES,
    "origem": PLACES,
    "destino": [*PLACES, "dead end"],
    "cd_mercadoria": COMMODITIES,
    "cd_mercadoria_conteinerizada": COMMODITIES,
    "tipo_navegacao": [None, "Fluvial", "Costeira"],
    "natureza_carga": [
        None,
        "Contêiner",
        "Granel Seco",
        "Granel Líquido",
        "granel seco",
    ],
    "sentido": [None, "", "Embarque"],
    "acondicionamento": [
        None,
        "Solta",
        "conteinerizada",
        "Conteinerizada ",
        *["Conteinerizada"] * 4,
    ],
    "sguf": [None, "QA", "QB"],
    "regiao_geografica": [None, "Norte", "norte"],
    "ano_inicio_operacao": [None, "2023", "0999", "23", "2023.0"],
    "conteinerizada": [None, "true", "false", "True", "1"],
}


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables."""
    rng = random.Random(seed)
    route_chain = [{"origem": f"R{n:02}", "destino": f"R{n + 1:02}"} for n in range(12)]
    return {
        "atracacao": [
            *_received(rng, schemas.CALLS, 260),
            {
                "id_atracacao": 900,
                "ano_pasta": 2024,
                "uf": SHIP * 50,
                "berco": "x" * 100,
            },
            {"id_atracacao": 901, "ano_pasta": 2025, "uf": "x" * 50 + " "},
            {"id_atracacao": 902, "data_inicio_operacao": "10/10/0999 00:00:00"},
            {
                "id_atracacao": -5,
                "recebido_em": datetime(1969, 12, 31, 23, 59, 59, 500_000),
            },
        ],
        "tempos_atracacao": _received(rng, schemas.DURATIONS, 160),
        "paralisacao": _received(rng, schemas.STOPPAGES, 260),
        "carga": [*_received(rng, schemas.CARGO, 400), *route_chain],
        "carga_conteinerizada": _received(rng, schemas.CONTENTS, 220),
        "download_pages": _generate_pages(),
        "archive_downloads": _generate_downloads(rng),
        "landing_files": _generate_landing_files(rng),
        "curated_files": _generate_curated_files(rng),
        "other_subject_files": [
            {"file_path": "c/2022/2022Carga_Rio.txt", "file_bytes": b"Rio\nAzul"}
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0] * 12 + [-3, -30, 28, -365])
    return DST_GAP_START + timedelta(
        days=days, hours=rng.choice([-48, -24, -1, 0, 0.5, 1, 24, 25, 49])
    )


def _random_value(
    rng: random.Random, field: schemas.Field, texts: list[str | None]
) -> object:
    if field.name in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[field.name])
    if field.type == "bigint":
        return rng.choice([None, 1, *[rng.randrange(70)] * 14])
    if field.name.startswith("data_"):
        fmt = (
            "%Y-%m-%dT%H:%M:%S.250"
            if field.type == "timestamp_ntz"
            else "%d/%m/%Y %H:%M:%S"
        )
        return (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.12
            else _random_timestamp(rng).strftime(fmt)
        )
    if field.name.startswith(("t_", "peso_", "teu")):
        return rng.choice(NUMBERS)
    return rng.choice(texts)


def _received(rng: random.Random, layout: schemas.Layout, count: int) -> list[dict]:
    def random_metadata() -> dict:
        delay = timedelta(
            days=rng.choice([0, 30, 60, 200]), microseconds=rng.choice([0, 0, 1])
        )
        return {
            "ano_pasta": rng.choice([2022, 2023, 2024]),
            "recebido_em": _random_timestamp(rng) + delay,
        }

    rows = [
        {f.name: _random_value(rng, f, TEXTS) for f in layout} | random_metadata()
        for _ in range(count)
    ]
    duplicates = rng.sample(rows, count // 10)
    redelivered = [row | random_metadata() for row in rng.sample(rows, count // 10)]
    revised = [
        row | {layout[-1].name: "revised"} for row in rng.sample(rows, count // 10)
    ]
    return rows + duplicates + redelivered + revised


def _generate_text_file(
    rng: random.Random, layout: schemas.Layout, damage: float = 0.1
) -> bytes:
    """Generate a CSV file with varying column order, header case, and missing or extra fields."""
    fields = list(layout)
    if rng.random() < 0.4:
        rng.shuffle(fields)
    if rng.random() < 0.2:
        fields.pop()
    if rng.random() < 0.3:
        header = rng.choice(
            ["Observação", "a.b `c`", "", "Peso_liquido", fields[0].header]
        )
        fields.append(schemas.Field("extra", header))
    convert_case = rng.choice([str, str, str.upper])
    lines = [";".join(convert_case(field.header) for field in fields)]
    for _ in range(rng.choice([0, 4, 9, 9])):
        cells = [
            _format_csv_field(rng, _random_value(rng, field, SINGLE_LINE_TEXTS))
            for field in fields
        ]
        if rng.random() < 0.1:
            cells = [*cells[: len(cells) // 2], "cut"]
        elif rng.random() < damage:
            cells.append("surplus")
        lines += [";".join(cells), *[""] * (rng.random() < 0.1)]
    newline = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "", BOM, BOM + newline, newline])
    content = (prefix + newline.join(lines) + rng.choice(["", newline])).encode()
    return (
        content.replace("Brás".encode(), b"Br\xe1s")
        if rng.random() < damage * 2
        else content
    )


def _format_csv_field(rng: random.Random, value: object) -> str:
    if isinstance(value, int) and rng.random() < 0.1:
        value = rng.choice(
            [f"-{value}", f" {value}", f"00{value}", "9" * 19, "2147483648"]
        )
    text = "" if value is None else str(value).replace("\n", "")
    needs_quotes = ";" in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_year_members(rng: random.Random, year: int) -> list[tuple[str, bytes]]:
    return [
        (f"{year}{subject}.txt", _generate_text_file(rng, layout))
        for subject, layout in schemas.SUBJECT_LAYOUTS.items()
        if rng.random() < 0.9
    ]


def _generate_landing_files(rng: random.Random) -> list[dict]:
    files = {
        f"{root}/{year}/{name}": content
        for root, years in {
            "a": [2019, 2021, 2022, 2023],
            "b ç": [2023, 2024],
            "c": [2020],
        }.items()
        for year in years
        for name, content in _generate_year_members(rng, year)
    }
    invalid_paths = [
        "a/2026",
        "a/2025/notes.txt",
        "a/2023/2022Carga.txt",
        "a/2023/old/2023Carga.txt",
    ]
    invalid_paths += [
        "a/2023/2023carga.txt",
        "a/20230/20230Carga.txt",
        "2023/2023Carga.txt",
    ]
    files |= {path: _generate_text_file(rng, schemas.CARGO) for path in invalid_paths}
    files |= {
        "c/2021/2021Carga.txt": b"",
        "c/2022/2022Carga.txt": f"{BOM}\r\n\n".encode(),
        "c/2022/2022TaxaOcupacao.txt": (
            "Posto;Período;Minutos;Taxa;Conferido;Nota;Grande;Enorme\n"
            "024;2022-01;-2147483648;1;FALSE;;2147483648;1234567890123456789\n"
            "7;2022-02;10;0.5;true;;01;1\n"
        ).encode(),
    }
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def _generate_curated_files(rng: random.Random) -> list[dict]:
    files = {
        f"{root}/{dataset}/part-{part_number}.csv": _generate_text_file(
            rng, layout, damage=0.03
        )
        for root in "abc"
        for dataset, layout in [
            ("atracacao", schemas.PORT_CALL_FACT),
            ("carga", schemas.CARGO_FACT),
        ]
        for part_number in range(4)
    }
    ignored_paths = [
        "a/atracacao/x.CSV",
        "a/atracacao/x.csv.tmp",
        "a/atracacao/0/x.csv",
        "a/x.csv",
    ]
    files |= {
        path: b"IDAtracacao\n1\n" for path in [*ignored_paths, "a/Atracacao/x.csv"]
    }
    files |= {
        "a/atracacao/_SUCCESS": b"",
        "d/atracacao/no-bytes.csv": b"",
        "d/atracacao/only-breaks.csv": b"\r\n\n",
        "d/atracacao/latin-1.csv": "Berço\nJosé\n".encode("latin-1"),
        "d/atracacao/long-row.csv": b"IDAtracacao;UF\n1;x\n2;x;\n",
        "d/atracacao/replacement.csv": 'UF\n\N{REPLACEMENT CHARACTER}\n"a;b"\n \nUF\n'.encode(),
    }
    return [
        {
            "file_path": path,
            "file_bytes": content,
            "modified_at": _random_timestamp(rng),
        }
        for path, content in files.items()
    ]


def _generate_downloads(rng: random.Random) -> list[dict]:
    archive_builders = {
        "zip": zip_bytes,
        "tar": tar_bytes,
        "tar.gz": lambda m: tar_bytes(m, "w:gz"),
    }
    attempts = []
    for site, year in [
        ("a", 2021),
        ("a", 2022),
        ("a", 2023),
        ("a", 2024),
        ("b", 2023),
        ("b", 2024),
    ]:
        for extension in ["zip", *rng.sample(list(archive_builders), 2)]:
            notes = [
                ("notes/", b""),
                ("notes/read.txt", b"old"),
                ("notes/read.txt", b"a\r\n\n\xffb\r"),
            ]
            members = [
                *_generate_year_members(rng, year),
                *notes,
                ("empty", b""),
                ("../mark", BOM.encode()),
            ]
            attempts.append(
                (site, year, extension, 200, archive_builders[extension](members))
            )

    valid_members = [("2024Carga.txt", b"IDCarga\n" + b"12345\n" * 200)]
    bad_checksum_zip = zip_bytes(valid_members, zipfile.ZIP_STORED).replace(
        b"12345", b"54321", 1
    )
    attempts += [
        ("a", 2024, "zip", 404, zip_bytes(valid_members)),
        ("a", 2024, "zip", None, None),
        ("a", 2024, "zip", 200, None),
        ("a", 2024, "zip", 200, b"<html>Busy</html>"),
        ("a", 2024, "zip", 200, zip_bytes(valid_members)[:-30]),
        ("c", 2024, "zip", 200, bad_checksum_zip),
        ("a", 2024, "ZIP", 200, zip_bytes(valid_members)),
        ("a", 2024, "rar", 200, b"Rar!"),
        ("a", 2024, "tar", 200, tar_bytes(valid_members)[:1000]),
        ("a", 2024, "tar.gz", 200, gzip.compress(tar_bytes(valid_members))[:-4]),
        ("a", 2024, "tar.gz", 200, zip_bytes(valid_members)),
        ("d", 2024, "zip", 200, zip_bytes(valid_members)),
    ]
    rng.shuffle(attempts)
    rows = [
        {
            "download_id": download_id,
            "site": f"{site}.example",
            "ano_pasta": year,
            "url": f"https://{site}.example/txt/{year}.{extension}",
            "fetched_at": datetime(rng.choice([2023, 2024]), 6, 1),
            "http_status": status,
            "file_bytes": content,
        }
        for download_id, (site, year, extension, status, content) in enumerate(attempts)
    ]
    empty_download = {
        "site": "d.example",
        "fetched_at": datetime(2025, 1, 1),
        "file_bytes": zip_bytes([]),
    }
    return [*rows, {"download_id": 99, **empty_download}]


def _generate_pages() -> list[dict]:
    def build_link(site: str, year: object, label: str = "Clique aqui.") -> str:
        return f'<a href="https://{site}.example/txt/{year}.zip">{label}</a>'

    pages = [
        ("a", None),
        ("a", build_link("a", 2024)),
        (
            "a",
            "<select><option>2024<option>2023<option>2022</select>"
            + build_link("a", 2023)
            + build_link("a", 2024),
        ),
        (
            "a",
            "<select>2024, 2024,2022</select>"
            + build_link("mirror", 2024)
            + build_link("a", 2024)
            + build_link("a", 2022),
        ),
        (
            "a",
            "<SELECT title='a>b'><option value=\"1999\">Ano<option>\t2021\r\n</SELECT >"
            + build_link("a", "Ano"),
        ),
        (
            "a",
            "<select>pt</select><select>2021\n2022</select><!-- <select>1</select> -->"
            + build_link("a", 2021),
        ),
        (
            "b",
            f"<select>{NBSP}2024</select><!--{build_link('x', 2024)}-->"
            + build_link("b", 2024, "\n<b>CLIQUE</b> aqui. "),
        ),
        (
            "b",
            "<select>2023</select>"
            + build_link("x", 2023, "Clique aqui")
            + build_link("b", 2023, "Clique  aqui."),
        ),
        (
            "c",
            "<select>2024</select><a name='x'>Clique aqui.</a>" + build_link("c", 2024),
        ),
        (
            "c",
            "<select>20.4</select><A\nHREF='txt/20.4.zip'>clique aqui.</A>"
            + build_link("c", 2024),
        ),
        (
            "c",
            "<a data-href='1'>no</a><abbr href='2'>no</abbr>"
            '<a href=""></a><a href=\'it"s>\'>&amp; 1 < 2</a>',
        ),
        (
            "c",
            "<a title=\"href='1'\" href = \"txt/2020.ZIP\" href='3'>Clique aqui.</a>"
            "<select></select>",
        ),
    ]
    return [
        {"page_id": page_id, "site": f"{site}.example", "html": html}
        for page_id, (site, html) in enumerate(pages)
    ]
