"""Small sample tables for tests. All names, notes and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FEATURES_SCHEMA = (
    "listing_id long, brand string, model string, reg_year double, mileage double,"
    " previous_owners double, engine_size double, paint_score double, transmission string,"
    " fuel_type string, seller_note string"
)
SCHEMAS = {
    "train_listings": f"{_FEATURES_SCHEMA}, price double",
    "test_listings": _FEATURES_SCHEMA,
    "sample_submission": "listing_id long, price double",
    "csv_lines": "line_id long, file_name string, dataset string, line_no long, line_text string",
    "listing_feed": (
        "event_id long, listing_id long, event_time timestamp_ntz, received_at timestamp_ntz,"
        " withdrawn boolean, brand string, model string, reg_year double, mileage double,"
        " previous_owners double, price double"
    ),
    "brand_aliases": "entry_no long, alias_key string, brand string",
    "model_aliases": "entry_no long, alias_key string, model string",
    "model_rules": "rule_no long, regex string, replacement string",
    "model_brands": "entry_no long, model string, brand string",
    "mapping_files": "file_name string, kind string, json_text string",
    "lineitem": "l_orderkey long, l_linenumber int, l_discount double, l_shipdate timestamp_ntz",
    "orders": "o_orderkey long, o_totalprice double",
    "events": "event_id long, event_type string, value double",
    "documents": "doc_id long, text string",
}

BRAND_ALIASES = [
    ("arvo", "Wrong"),
    ("arvo", "Arvo"),
    ("rvo", "Arvo"),
    ("rvo", "Arvo"),
    ("bel mont", "Bel-Mont"),
    ("zeda", "Žeda"),
    ("Zeda", "Žeda"),
    ("unknown", "Arvo"),
    ("unknown", None),
    ("", "Blank"),
]
MODEL_ALIASES = [
    ("comet", "Comet"),
    ("come", "Comet"),
    ("comet+", "Comet+"),
    ("cometmk2", "Comet Mk2"),
    ("coment", "Coment"),
    ("3tier", "3 Tier"),
    ("lumina", "Lumen"),
    ("lumina", "Lumina"),
    ("luminaroamer", "Lumina Roamer"),
    ("luminA", "Lumina"),
    ("lumíno", "Lumino"),
    ("newton", "Newton"),
    ("orphan", "Orphan"),
    ("ghost", None),
    ("n2", "N2"),
]
MODEL_RULES = [
    ("^(all)?new", ""),
    ("([a-z])0([a-z])", r"\1o\2"),
    ("^([2-9])tier?$", r"\1tier"),
    ("^([2-9])tie$", r"\1tier"),
    ("rmr", "roame"),
    ("roame(highroof)?$", r"roamer\1"),
    ("^(.+) Mk2$", r"\1 II $"),
]
MODEL_BRANDS = [
    ("Comet", "Bel-Mont"),
    ("Comet", "Arvo"),
    ("Comet+", "Arvo"),
    ("Comet II $", "Arvo"),
    ("3 Tier", "Bel Mont"),
    ("Lumina", "Zeda"),
    ("Lumina Roamer", None),
    ("N2", "Solo"),
]

_BRANDS = [
    "Arvo",
    "ARVO2",
    "rvo",
    "\u00a0Arvo\t",
    "Bel-Mont",
    "bel_mont\u2028",
    "Zeda",
    "Žeda",
]
_BRANDS += ["unknown", "", " ", "007", "İSİS", "ΟΔΟΣ", "A.R.V.O", "o'k\\", None, None]
_MODELS = [" Comet"] * 12 + [
    "COMET",
    " Come",
    "Com",
    "c0met",
    "New Comet",
    "All-new Comet+",
    "new",
]
_MODELS += [
    "Comet Mk2",
    "3 Tie",
    "3 Tier",
    "Lumina",
    "LUMİNA",
    "Lumina Rmr",
    "Lumin",
    "Lumino",
]
_MODELS += [
    "Newton",
    "Orphan",
    "Ghost",
    "N2",
    "n2xy",
    "Coment",
    "Comets",
    "Cmoet",
    "--",
    "",
    None,
]
_MODELS += [
    'say "hi"\\\n',
    "ｃｏｍｅｔ",
    "comet" + "x" * 90,
    "comet" + "x" * 40 + "y" + "x" * 50,
]
_MISSING = [None, math.nan]


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named schema from tuples or dicts. Dicts may omit columns."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if not path.is_dir():
            pq.write_table(arrow_table(name, tables.get(name, [])), path)
    return str(data_dir)


def write_files(base_dir: Path, contents: dict[str, str]) -> str:
    """Write text files at their relative paths, without newline translation."""
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def number_entries(entries: list[tuple]) -> list[tuple]:
    """Number the entries, then reverse them so that row order differs from entry order."""
    return [(entry_no, *entry) for entry_no, entry in enumerate(entries, start=1)][::-1]


def dictionaries() -> dict[str, list]:
    return {
        "brand_aliases": number_entries(BRAND_ALIASES),
        "model_aliases": number_entries(MODEL_ALIASES),
        "model_rules": number_entries(MODEL_RULES),
        "model_brands": number_entries(MODEL_BRANDS),
    }


def csv_files() -> dict[str, list[str]]:
    return {
        "train/a.csv": [
            "listing_id,brand,model,reg_year,mileage,previous_owners,price,seller_note",
            "1,Arvo, Comet,2019,500,0,1000,plain",
            "1,Arvo, Comet,2019,500,0,1000,plain",
            '2,,"Lumina",2018.5, 1e3 ,+1,-.5,"says ""as new"", twice\\"',
            "",
            '3,NA,"N/A",2025,"",null,NaN, NA',
            "4,Zeda",
            ",,,,,,,",
            ",,,,,,,,",
            '5,"Arvo,Comet',
            '6,Ar"vo,Comet',
            '7,"Arvo"x,Comet',
            "8,Arvo,Comet,soon",
            "9.0,Arvo,Comet,2017",
            "9223372036854775807,rvo,come,1970",
            "9223372036854775808,Arvo,Comet,2017",
            "10,Arvo,Comet,2017,Infinity",
            "11,Arvo,Comet,2017,1d",
            "12,Arvo,Comet,2017,١٢",
            '13,Arvo,3 Tie,2018,-4,0,5.,"' + 'long, ""note"" ' * 2000 + '"',
            " ",
        ],
        "train/b.csv": [
            '"price",model,colour,model,Brand,listing_id',
            "7,Comet+,red,ignored,ignored, +14 ",
            "8,Orphan",
        ],
        "train/empty-header.csv": ["", "15,Arvo", ""],
        "train/broken-header.csv": ['listing_id,"brand', '16,"Arvo'],
        "test/a.csv": [
            'listing_id,brand,engine_size,,"a.b`, c"',
            "17,Arvo,,1,2",
            "18,7,",
        ],
        "sample/only-header.csv": ["listing_id,price"],
    }


def csv_lines(files: dict[str, list[str]], first_id: int = 1) -> list[tuple]:
    lines = [
        (name, name.split("/")[0], line_no, text)
        for name, file_lines in sorted(files.items())
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=first_id)]


def mapping_files() -> list[tuple]:
    rules = [
        {"pattern": pattern, "replace": replace} for pattern, replace in MODEL_RULES[1:]
    ]
    aliases = dict(MODEL_ALIASES[2:]) | {
        "comet": "Comet",
        "lumin": "Lumina",
        "n2": None,
    }
    brands = '{"arvo": "X", "arvo": "Arvo", "zeda": "Zeda", "unknown": null, "a r v o": "Arvo"}'
    return [
        ("next/brands.json", "brands", brands),
        (
            "next/models.json",
            "models",
            json.dumps({"aliases": aliases, "regex_rules": rules}),
        ),
        (
            "next/parents.json",
            "parents",
            json.dumps(dict(MODEL_BRANDS[:-1]) | {"Orphan": "Žeda"}),
        ),
        ("draft/brands-a.json", "brands", r'{"": "\u017d", "A\"": "1", "a\"": null}'),
        ("draft/brands-b.json", "brands", '{"arvo": "Arvo", "zeda":'),
        (
            "draft/models-a.json",
            "models",
            '{"note": [1, {}], "aliases": {"a": "A", "a": "B"}}',
        ),
    ]


def make_edge_case_tables(n_rows: int = 400) -> dict[str, list]:
    """Generate edge-case rows for all tables, skewed so about a third of listings share a model."""
    choose = random.Random(7).choice

    def make_listing(listing_id: int) -> dict:
        return {
            "listing_id": listing_id,
            "brand": choose(_BRANDS),
            "model": choose(_MODELS),
            "reg_year": choose(
                [*range(2015, 2019)] * 4 + [1970, 2020, 2020.5, 2031] + _MISSING
            ),
            "mileage": choose(
                [-5, 0, -0.0, 999.5, 1000, 999999, *range(9000, 9040)] + _MISSING
            ),
            "previous_owners": choose([0, 0, -0.0, 1, 2, -1, 1.5] + _MISSING),
            "engine_size": choose([1.5, 1.5, None]),
            "paint_score": choose(_MISSING),
            "transmission": choose(["Manual", " MANUAL ", "Twin-Clutch", "", None]),
            "fuel_type": choose(["Petrol", "petrol", None]),
            "seller_note": choose(
                [None, "", "Café, 2 keys\n🚗", "Café, 2 keys\n🚗", "x " * 9000]
            ),
            "price": choose([0, -1, 1, 900000, *range(15000, 15120, 3)] + _MISSING),
        }

    def make_event(event_id: int) -> dict:
        sent_at = datetime(2020, 10, 24, 23) + timedelta(hours=choose([0, 1, 2, 30]))
        delay = timedelta(seconds=choose([-60, 0, 3600, 3601, 20 * 86400]))
        return make_listing(
            choose([None, 3, 3, 3, 3, *range(0, 30, 2), 9001, 9002])
        ) | {
            "event_id": event_id,
            "event_time": choose([sent_at] * 9 + [None]),
            "received_at": sent_at + delay,
            "withdrawn": choose([False, False, None, True]),
        }

    events = [make_event(event_id) for event_id in range(n_rows // 2)]
    headerless_line = (999, "test/headless.csv", "test", 2, "19,Arvo")
    # The first timestamp falls in a daylight saving gap in some time zones.
    timestamps = [datetime(2020, 3, 29, 1, 30), datetime(2020, 3, 29, 2, 30), None]
    return {
        **dictionaries(),
        "train_listings": [make_listing(3 * i) for i in range(n_rows)][::-1],
        "test_listings": [make_listing(5000 + i) for i in range(n_rows // 4)],
        "sample_submission": [(5000 + i, 100) for i in range(2, n_rows // 4 + 1)]
        + [
            (5002, 100),
            (5002, math.nan),
            (5003, 0),
            (5004, math.inf),
            (None, 5),
            (None, None),
        ],
        "csv_lines": [*csv_lines(csv_files()), headerless_line],
        "listing_feed": events + events[::7],
        "mapping_files": mapping_files(),
        "lineitem": [
            (
                i // 3,
                choose([1, 2, None]),
                choose([0.0, -0.0, 0.1] + _MISSING),
                choose(timestamps),
            )
            for i in range(50)
        ],
        "orders": [(1, 2.5)],
        "events": [(1, None, None), (1, None, math.nan)],
        "documents": [(1, "a" * 5000), (2, "a" * 5000 + "b"), (3, ""), (4, None)],
    }
