"""Small edge-case tables with many nulls, duplicates, ties, cycles and malformed values.

All names, tax ids and addresses are synthetic. Mojibake and corrupt content are intentional.
"""

import random
import zipfile
from datetime import date

from tests.builders import (
    HEADER,
    at,
    make_claims_archive,
    make_listing_page,
    make_statement_archive,
    make_text_row_xml,
    workbook,
    make_zip,
)

_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "NA",
    " ",
    "-100",
    "-100.50",
    "1.234",
    "1.234.567",
    "1,234.56",
    "R$ 1,00",
    "(1,00)",
    "0,005",
    "-0,005",
    "1,5e3",
    "1_0,5",
    "\u00a012,5\t",
    ".5",
    "5,",
    "²",
    "abc",
    "1,0e15",
    "-0,00",
]
_ACCOUNTS = [
    "3",
    "31",
    "311",
    "311101",
    "4",
    "41",
    "411",
    "412",
    "418",
    "411101",
    "411101001",
    "4111010",
    "411101001002",
    "411101001002003",
    "412999000001000",
    "1",
    "12",
    "9",
    "041",
    "4.1",
    "",
    None,
]
_DESCRIPTIONS = [
    "Eventos conhecidos",
    "EVENTOS CONHECIDOS",
    "Eventos conhecdos",
    "Provisão de sinistros",
    "ProvisÃ£o de sinistros",
    "Provisa\u0303o  de\u00a0sinistros ",
    "Preventorio",
    "Sinistralidade",
    'Eventos; "rede",\nprópria',
    "Mensalidades",
    "Ã",
    " ",
    "ab",
    "NULL",
    "",
    None,
]
_OPERATORS = [
    *["00000777"] * 6,
    "777",
    " 777 ",
    "1",
    "2",
    "3",
    "5",
    "10",
    "12",
    "s/n",
    "1" * 19,
    None,
]
_TAX_IDS = [
    "11222333000181",
    "11.222.333/0001-81",
    "11222333000182",
    "99888777000100",
    "1" * 14,
    "123",
    "NA",
    *[None] * 12,
]
_HREFS = [
    "1T2025.zip",
    "2T2025.ZIP",
    "./3T2025.zip",
    "4T2024.zip",
    "4T2024_v2.zip",
    "1T2025.zip.md5",
    "0T2025.zip",
    "1T2025.zip?v=1&amp;b=2",
    "2025.zip/",
    "/x/1T2025.zip",
    "//h1.example/r/2T2023.zip",
    "layout.zip",
    "extra/",
    "extra/",
    "dead/",
    "../2024/",
    "../",
    "./",
    "/",
    "?C=N/",
    "",
    "#top",
    "HTTPS://h1.example/r/2025/",
    "http://[mirror/",
    "../../../../",
    "mailto:help@h.example",
]


def _make_statement_lines(rng: random.Random) -> list[tuple]:
    names = [f"{quarter}T{year}" for year in (2024, 2025) for quarter in (1, 2, 3, 4)]
    names += ["4T2021", "0T2024", "12t2025", "undated"]

    def generate_amount():
        valid_amount = (
            f"{rng.choice([1, 1, 1, -1]) * rng.randrange(4) * 10},{rng.choice('05')}"
        )
        return rng.choice([valid_amount] * 4 + [rng.choice(_EDGE_CASE_AMOUNTS)])

    lines = [
        (
            line_id,
            at(rng.randrange(-40, 40) * 15 + rng.choice([0, 0, 1e-6])),
            rng.choice(names) + rng.choice([".zip", ".zip", "_v2.ZIP"]),
            rng.choice(
                [
                    "2025-01-01",
                    "01/04/2024",
                    "2024-07-01 00:00:00",
                    "2025-02-30",
                    "1/1/25",
                    None,
                ]
            ),
            rng.choice(_OPERATORS),
            rng.choice(_ACCOUNTS),
            rng.choice(_DESCRIPTIONS),
            generate_amount(),
            generate_amount(),
        )
        for line_id in range(-20, 2000)
    ]
    refiled = [(5000 + i, *row[1:]) for i, row in enumerate(rng.sample(lines, 40))]
    return lines + refiled + rng.choices(lines + refiled, k=150)


def _make_registry_records(rng: random.Random) -> list[tuple]:
    dates = [
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 6, 15),
        date(2025, 1, 1),
        date(2025, 6, 30),
    ]
    operator_ids = [
        "777",
        "00000777 ",
        "x",
        None,
        *map(str, [1, 2, 3, 5, *range(20, 40)]),
    ]
    return [
        (
            record_id,
            rng.choice(dates),
            rng.choice(operator_ids),
            rng.choice(_TAX_IDS),
            rng.choice(["Alfa Saúde", "Alfa Saúde", "ALFA SAÚDE", "  ", "None", None]),
            None,
            rng.choice(["Seguradora", "Seguradora", "ALL", ""]),
            None,
            rng.choice(["SP", "SP", " sp", "RJ", " ", None]),
            rng.choice(
                [f" Box{rng.randrange(30)}@h.example", "no address", "NA", None]
            ),
        )
        for record_id in rng.sample(range(1000), 90)
    ]


def _make_page_fetches(rng: random.Random, roots: list[str]) -> list[tuple]:
    folders = [
        "2025/",
        "2024/",
        "2023/",
        "2025/extra/",
        "2024/extra/",
        "2025/extra/extra/",
    ]
    fetches = [
        (root, at(0), 200, make_listing_page("2025/", "2024/", "1T2022.zip"))
        for root in roots
    ]
    for url in (root + folder for root in roots for folder in folders):
        for _ in range(rng.choice([0, 1, 2, 3, 3])):
            html = rng.choice(
                [make_listing_page(*rng.choices(_HREFS, k=12))] * 9 + [None]
            )
            fetches.append(
                (
                    url,
                    at(rng.randrange(3) * 45),
                    rng.choice([200] * 7 + [404, None]),
                    html,
                )
            )
    fetch_rows = [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]
    return (
        fetch_rows
        + rng.choices(fetch_rows, k=20)
        + [(-1, "no scheme", at(-1), 500, None)]
    )


def make_edge_case_archives() -> dict[str, bytes]:
    """Build one archive for each non-fatal statement edge case."""
    comma_csv = "DATA,REG_ANS,DESCRICAO,VALOR\n2025-01-01,1,Provisão de eventos,-1.5\n"
    sheet_xml = make_text_row_xml(1, "DESCRICAO", "VALOR") + make_text_row_xml(
        3, "Eventos", "2,5", "beyond the header"
    )
    uncompressed_zip = make_zip(
        ("a.csv", f"{HEADER}\n;1;4;Eventos;1\n"), method=zipfile.ZIP_STORED
    )
    return {
        "1T2025.zip": make_statement_archive(
            '2025-01-01;000123;411;" Eventos; ""rede"", própria\r\nfim ";12.345.678,9',
            "NA;;412;Sinistro retido;-0,0",
            "",
            "2025-01-01;1",
            ";;;Mensalidades;1",
            ";;;evento;0,00001",
        ),
        "_2t2024 (cópia).ZIP": make_statement_archive(
            "Sinistro;NA;1.234", header="ds_descricao;REG_ANS;VALOR"
        ),
        ".3T2024%20final.zip": make_statement_archive(
            "1;2;Eventos;3", header="data;reg_ans;descricao;valor"
        ),
        "0T2025.zip": make_statement_archive(
            "1,5;2,5;Eventos", header="VL_SALDO_INICIAL;VL_SALDO_FINAL;DESCRICAO"
        ),
        "1T2024_labels.zip": make_statement_archive(
            "x;2025-01-01;1;4;Eventos;1", "y;2025-01-01;1;4;Sinistros"
        ),
        "1T2024_long.zip": make_statement_archive(
            "2025-01-01;1;4;Eventos;1,0", "2025-01-01;1;4;Eventos;2,0;é"
        ),
        "1T2024_quote.zip": make_statement_archive("2025-01-01;1;4;Eventos;1", '"open'),
        "1T2024_accent.zip": make_statement_archive(
            "Eventos;-1", header="DESCRIÇÃO;VALOR"
        ),
        "1T2024_comma.zip": make_zip(("a.txt", comma_csv.encode())),
        "1T2024_fallback.zip": make_zip(
            ("a.CSV", f"\ufeff{comma_csv},2,Sinistros; rede,3\n".encode())
        ),
        "1T2024_mark.zip": make_zip(
            ("a.csv", f"\ufeff{HEADER}\n2025-01-01;1;4;Eventos é;1\n".encode())
        ),
        "1T2024_book.zip": make_zip(
            ("a.pdf", ""), ("b/", ""), ("b/c.XLSX", workbook(sheet_xml)), ("d.csv", "")
        ),
        "1T2024_nobook.zip": make_zip(("a.xlsx", "not a workbook")),
        "1T2024_checksum.zip": uncompressed_zip.replace(b"Eventos;1", b"Eventos;7"),
        "1T2024_nothing.zip": make_zip(("a.csv", "")),
        "1T2024_header.zip": make_statement_archive(),
        "1T2024_manual.zip": make_zip(("a.pdf", "x")),
        "1T2024_income.zip": make_statement_archive("Mensalidades", header="DESCRICAO"),
        "undated.zip": make_claims_archive(1),
        "broken.zip": b"not an archive",
        "1T2025.zip.md5": b"0123",
    }


def _make_followup_files(rng: random.Random) -> list[tuple]:
    """Build same-quarter archives with varying overlap, plus valid and malformed registry files."""
    entries = [
        f";{operator};4;Evento {n}"
        for operator in ("1", " 01", "2", "x")
        for n in range(4)
    ]
    files = [(2, "1T2025.zip", b""), (99, "1T2025_v2.zip", make_claims_archive(5))]
    for i in range(60):
        sampled_entries = rng.choices(entries, k=rng.randint(1, 9))
        rows = [f"{entry};{i},005" for entry in sampled_entries]
        files.append((1 + i % 2, f"1T2025_{i}.zip", make_statement_archive(*rows)))
    header = "REG_ANS;RAZAO_SOCIAL;UF\n"
    records = '1;Antiga;SP\n\n001;"Nova; ""S.A.""";NA\n2;Curta\n3;Longa;RJ;x\nx;Sem;MG\n4;Saúde;\n'
    registries = [
        f"\ufeff{header}{records}".encode(),
        (header + records).encode("iso-8859-1"),
        f'{header}1;"open;SP'.encode(),
        (header.lower() + records).encode(),
        header.encode(),
        b"",
    ]
    files += [
        (portal_id, "registry.csv", content)
        for portal_id, content in enumerate(registries, start=1)
    ]
    return [(*key, at(rng.randrange(-2, 9)), content) for *key, content in files]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    roots = [f"https://h{i}.example/r/" for i in range(1, 13)]
    portals = [
        (portal_id, root, f"{root}registry.csv")
        for portal_id, root in enumerate(roots, start=1)
    ]
    portals += [
        (13, "https://h1.example/r/index", "https://h2.example/r/2025/1T2025.zip"),
        (14, "https://h1.example/r/", "https://h1.example/"),
        (15, "https://unfetched.example/", "https://unfetched.example/registry.csv"),
    ]
    names = ["1T2025.zip", "2T2025.ZIP", "3T2025.zip", "4T2024.zip", "4T2024_v2.zip"]
    valid_zip = make_claims_archive(1, 2)
    no_amount_zip = make_statement_archive("Eventos", header="DESCRICAO")
    contents = (
        [valid_zip] * 6
        + [make_claims_archive(3)] * 3
        + [make_statement_archive(), valid_zip[:60], b"", no_amount_zip]
    )
    urls = [
        root + folder + name
        for root in roots
        for folder in ("2025/", "2025/extra/")
        for name in names
    ]
    responses = [
        (
            url,
            rng.choice([200] * 8 + [404, None]),
            rng.random() < 0.1,
            rng.choice([*contents, None]),
        )
        for url in urls + [f"{root}registry.csv" for root in roots]
    ]
    landing_files = [
        (1, name, content) for name, content in make_edge_case_archives().items()
    ]
    landing_files += [
        (portal_id, name, rng.choice(contents))
        for portal_id in [*range(2, 12), 99]
        for name in rng.sample([*names, "registry.csv"], 4)
    ]
    landing_files.append((98, "notes.txt", b"no archive here"))
    # The last timestamp is midnight on 1 July 2025.
    timestamps = [at(-1), at(0), at(181 * 24 * 60 - 1), at(181 * 24 * 60)]
    return {
        "statement_lines": _make_statement_lines(rng),
        "operator_registry": _make_registry_records(rng),
        "portals": portals,
        "listing_pages": _make_page_fetches(rng, roots),
        "file_responses": responses,
        "landing_files": [
            (*key, rng.choice(timestamps), content) for *key, content in landing_files
        ],
        "followup_files": _make_followup_files(rng),
        "account_chart": [
            ("3", "31", "Receitas"),
            ("31", "3", "Mensalidades"),
            ("4", None, "Despesas"),
            ("41", "4", "Eventos conhecidos"),
            ("411", "41", "EVENTOS  CONHECIDOS!"),
            ("411101", "411", "Provisão de sinistros"),
            ("412", "unknown", "--"),
            ("12", "12", "NA"),
        ],
    }
