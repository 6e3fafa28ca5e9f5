"""Small synthetic tables dense in edge cases: ties, nulls, duplicates, boundary values and malformed input.

Values are sampled from short lists so that keys often collide and incident intervals often start or end
exactly on a tick or on another interval's boundary.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import (
    CONFLICT,
    DAMAGE,
    DETOUR,
    SLOW,
    Row,
    at,
    make_payload_body,
    to_csv_line,
    make_incident,
    landing_time,
    make_payload,
    make_popup,
    make_record,
    make_status,
    write_parquet,
)

_random = random.Random(7)
_pick = _random.choice

# The ninth poll falls in New York's daylight saving time gap.
POLLS = [
    at(hours) for hours in (2, 4, 6, 9, 12, 14.5, 18, 36, 218.5, 222, 240, 300, 480)
]

_STATUSES = [
    CONFLICT,
    CONFLICT,
    CONFLICT,
    DAMAGE,
    DAMAGE,
    DETOUR,
    SLOW,
    SLOW,
    CONFLICT.upper(),
    f"{CONFLICT} ",
    "",
    None,
]
_SECTIONS = [
    "a - b",
    "a - b",
    "a - b",
    "b - a",
    "b - c",
    "c - d",
    "e - f",
    "g - g",
    "none - h",
    "h - ",
    "i",
    "",
    None,
    "j - k - l",
    "Z - á",
    "none - none",
]
_TEXTS = [
    "uno",
    "dos",
    "",
    "n/a",
    "null",
    None,
    " pad ",
    'di "hola", ya',
    "línea\nnueva",
    "cr\r\nlf",
    "barra\\",
    "#1",
    "🚧",
    "～",
]
_LATITUDES = [
    -17.5,
    -17.5,
    -17.50001,
    -17.4,
    -17.3,
    -17.61234,
    -17.95,
    -23.0,
    -9.0,
    -23.00001,
    17.5,
    0.0,
    None,
    math.nan,
]
_LONGITUDES = [-65.5, -65.5, -65.5, -65.4, -65.6, -65.21, -70.0, -57.0, 0.0, None]
_TIME_OFFSETS = [timedelta(0)] * 5 + [
    timedelta(microseconds=1),
    -timedelta(microseconds=1),
    timedelta(seconds=1),
    timedelta(minutes=37),
]


def _make_archive_row(row_id: int) -> Row:
    tick = _pick([at(0), at(0), at(-24 * 29), datetime(2023, 8, 14)]) + timedelta(
        hours=6 * _random.randint(-10, 3)
    )
    start = _pick([tick + _pick(_TIME_OFFSETS)] * 12 + [None])
    end = _pick(
        [
            tick
            + timedelta(hours=_pick([-6, 0, 1, 6, 6, 12, 24, 48, 24 * 35]))
            + _pick(_TIME_OFFSETS)
        ]
        * 3
        + [None]
    )
    return make_incident(
        row_id,
        start,
        end,
        fecha_consulta=tick + timedelta(hours=_pick([-6, 0, 0, 6, 6, 12, 72])),
        latitud=_pick(_LATITUDES),
        longitud=_pick(_LONGITUDES),
        estado=_pick(_STATUSES if end or row_id % 4 == 0 else [SLOW, DETOUR, None]),
        seccion=_pick(_SECTIONS),
        evento=_pick(_TEXTS[:6]),
        clima=_pick(_TEXTS[:6]),
        tipo_de_carretera=_pick(["grava", None]),
        sector=_pick(_TEXTS),
    )


def _make_archive() -> list[Row]:
    rows = [
        _make_archive_row(row_id)
        for row_id in _random.sample(range(-100_000, 900_000), 360)
    ]
    return rows + [
        {**row, "row_id": 2**40 + i}
        for i, row in enumerate(_random.choices(rows, k=40))
    ]


def _make_sighting(
    record_id: int,
    poll_ts: datetime,
    key_index: int,
    start: datetime | None,
    latitude: float | None,
    longitude: float | None,
) -> Row:
    """Build a feed record for the given incident, formatting its key in one of the ways the feed might."""
    start_variants = (
        [None, "", " "]
        if start is None
        else [f"{start}", f"\xa0{start}", start.isoformat("T")]
    )
    latitude_variants = (
        [None, "\t", "NaN"]
        if latitude is None
        else [f"{latitude}", f" {latitude:.7f} ", f"{latitude:e}"]
    )
    statuses = [
        make_status(CONFLICT),
        make_status(DETOUR),
        make_status(SLOW),
        {"codigo_estado": None, "descripcion_estado": " X "},
    ]
    return make_record(
        record_id,
        poll_ts,
        _pick(start_variants),
        _pick(latitude_variants),
        longitud_inicio_seccion=None if longitude is None else str(longitude),
        estado=_pick(statuses[: 1 + key_index % 4]),
        inicio_seccion=[" Ñandú", None, "A"][key_index % 3],
        descr_sector=_TEXTS[key_index % len(_TEXTS)],
    )


def _make_records(archive: list[Row]) -> list[Row]:
    whole_second_rows = [
        row
        for row in archive
        if not (row["fecha_reporte"] and row["fecha_reporte"].microsecond)
    ]
    archive_sample = [row for row in whole_second_rows if row["fecha_fin"] is None][
        :25
    ] + whole_second_rows[:8]
    keys = [
        (row["fecha_reporte"], row["latitud"], row["longitud"])
        for row in archive_sample
    ]
    keys += [
        (
            _pick([at(1), at(6), at(-24 * 400), at(218.25), at(900)]),
            -18 - n / 7,
            -64.000005,
        )
        for n in range(25)
    ]
    rows = []
    for poll_ts in POLLS:
        for key_index, key in enumerate(keys):
            for _ in range(_pick([1, 1, 1, 1, 2] + [0] * (key_index % 3))):
                rows.append(_make_sighting(len(rows) * 1_000, poll_ts, key_index, *key))
    return rows + [
        make_record(-1, POLLS[0], "2024-02-30 10:00:00"),
        make_record(-2, POLLS[4], at(1), "-17,5", estado=None),
        make_record(
            -3, POLLS[4], "2024-03-01", "1e999", clima={"descripcion_clima": None}
        ),
        make_record(-4, POLLS[10], at(1), "1.5d", evento=None),
    ]


def _make_payloads(records: list[Row]) -> list[Row]:
    rows = []
    for poll_ts in POLLS:
        poll_records = [row for row in records if row["poll_ts"] == poll_ts]
        delay = timedelta(hours=7 if poll_ts == POLLS[2] else 0)
        for batch in (poll_records[::2], [], poll_records[1::2]):
            rows.append(
                make_payload(
                    len(rows), poll_ts, batch, landed_at=landing_time(poll_ts + delay)
                )
            )
    valid_body = make_payload_body([make_record(0, at(0), at(1), -17.25)])
    bodies = [
        None,
        "",
        "<html>",
        "{}",
        valid_body[:-9],
        f"{valid_body} x",
        valid_body[1:-1],
        f"{valid_body[:-1]},null]",
        f"{valid_body[:-1]},3]",
    ]
    bodies += [
        valid_body.replace('"', "'"),
        "[]",
        "[{}]",
        valid_body.replace('"clima": {"descripcion_clima": "Dato"}', '"clima": "sol"'),
    ]
    bodies += [
        valid_body.replace(
            "[{", '[{"fotos": [1], "Ruta": "7", "n\\u00famero": 7, "ok": true, '
        )
    ]
    rows += [make_payload(100 + i, at(500 + i), body) for i, body in enumerate(bodies)]
    rows += [
        make_payload(200, POLLS[7], "[]", http_status=503),
        make_payload(201, at(600), valid_body, http_status=None),
    ]
    return rows + rows[3:6] + rows[:1]


def _make_archive_lines(archive: list[Row]) -> list[Row]:
    lines = [to_csv_line(row) for row in archive[:250]]
    lines += [to_csv_line({**row, "fecha_fin": at(-1)}) for row in archive[200:]]
    lines += [to_csv_line(_make_archive_row(0)) for _ in range(40)]
    valid_line = to_csv_line(make_incident(0, at(-3), estado=CONFLICT))
    lines += [
        "fecha_consulta,fecha_reporte",
        "",
        "a,b",
        f"{valid_line},",
        f'{valid_line}"abierto',
        f'{valid_line}a"b',
        f'{valid_line}"a"b',
    ]
    lines += [
        valid_line.replace("-17.50000", text)
        for text in ('" -17.500006 "', "nan", "inf", '"-17,5"')
    ]
    lines += [
        valid_line.replace("21:00:00", text)
        for text in ("24:00:00", "21:00", "21:00:00 ")
    ]
    _random.shuffle(lines)
    return [{"line_no": 3 * i, "line": line} for i, line in enumerate(lines)]


def _make_map_pages(records: list[Row]) -> list[Row]:
    pages = []
    for poll_ts in POLLS[1:8]:
        popups = [
            make_popup(
                [
                    ("Fecha Reporte:", row["fecha_registro_hora"] or ""),
                    ("Estado:", _pick([CONFLICT.upper(), SLOW])),
                    *_random.choices(
                        [
                            ("Secci&oacute;n:", "R&#237;o - B"),
                            (" Clima: ", "x"),
                            ("CLIMA:", "Dato"),
                            ("Clima", "&amp;lt;"),
                        ],
                        k=2,
                    ),
                    ("Trabajos de conservación vial:", "&nbsp;Sin' + ' cuadrilla"),
                ],
                row["latitud_inicio_seccion"] or "",
                row["longitud_inicio_seccion"] or "",
            )
            for row in records
            if row["poll_ts"] == poll_ts
            and (row["record_id"] < 0 or _random.random() < 0.8)
        ]
        media_popups = [
            make_popup([("Video:", "youtube")]),
            make_popup([("Video:", "you' + 'tube")]),
            """m.bindPopup('<img alt="" src="b">');""",
        ]
        pages += [
            (poll_ts, "\n".join(popups[::2] + media_popups)),
            (poll_ts, "\r\n".join(popups[1::2])),
            (poll_ts, None),
        ]
    pages.append((POLLS[8], "<html></html>"))
    return [
        {"page_id": page_id, "poll_ts": poll_ts, "url": "u", "html": html}
        for page_id, (poll_ts, html) in enumerate(pages)
    ]


def _make_proxy_exports() -> list[Row]:
    def make_proxy_entry() -> Row:
        return {
            "ip": _pick(["192.0.2.1", "192.0.2.2", " ", None]),
            "port": _pick([80, "80", None]),
            "type": _pick(["1", 2, "12", "9", " 1", None]),
        }

    rows = []
    for run_id in range(60):
        for page in (0, 1, 2, 3):
            valid_json = json.dumps(
                {
                    "proxies": [make_proxy_entry() for _ in range(4)]
                    + _pick([[], [], [None], [7, [], "x"]])
                }
            )
            if _random.random() < 0.9:
                payload = _pick(
                    [valid_json] * 14
                    + [
                        None,
                        valid_json[:-3],
                        f"{valid_json}}}",
                        "[]",
                        "{}",
                        '{"proxies": []}',
                        '{"proxies": "no"}',
                    ]
                )
                rows.append({"run_id": run_id, "page": page, "payload": payload})
    return rows + rows[:9]


def _make_proxy_listings() -> list[Row]:
    table_rows = [
        "<tr><td> 192.0.2.1\n</td><td><a href='/p'>80</a></td><td>x &amp; y</td>"
        "<td></td><td></td><td>&nbsp;<i>HTTP</i></td></tr>",
        '<TR class="par"><TD>192.0.2.3</TD><TD>80</TD><TD></TD><TD></TD><TD></TD><TD>https</TD></TR>',
        "<tr><td><strong>192.0.2.4:</strong><span>81</span><span>2</span></td><td><abbr>no</abbr><a>S</a></td>"
        "<td></td><td></td><td></td><td></td></tr>",
        "<!-- <tr><td>oculto</td></tr> -->",
    ]
    heads = [
        "<META content='demo &amp; 1' name='_token'>",
        '<meta name="_token"><meta name="_token" content="later">',
        '<script>"<meta name="_token" content="js">"</script><input data-name="_token" value="no">',
        '<input name="_token" value=""><div id="captcha-img" src=" /i.png ">',
    ]
    pages = []
    for page_id in range(90):
        body = "".join(_random.choices(table_rows, k=3)) + _pick(
            [""] * 6 + ["<tr><td>aviso</td></tr>"]
        )
        html = f"{_pick(heads)}<table><thead><tr><td>ip</td></tr></thead><tbody>{body}</tbody></table>"
        layout = _pick(["wide"] * 4 + ["narrow", "nested", "other"])
        pages.append(
            {
                "page_id": page_id * 40_000,
                "run_id": _random.randint(20, 70),
                "layout": layout,
                "html": _pick([html] * 9 + [None]),
            }
        )
    return pages


def _make_tables() -> dict[str, list[Row]]:
    archive = _make_archive()
    records = _make_records(archive)
    return {
        "incident_archive": archive,
        "feed_records": records,
        "feed_payloads": _make_payloads(records),
        "archive_lines": _make_archive_lines(archive),
        "map_pages": _make_map_pages(records),
        "proxy_exports": _make_proxy_exports(),
        "proxy_listings": _make_proxy_listings(),
        "proxy_types": [
            {"code": code, "label": label}
            for code, label in (("1", "http"), ("2", "https"), ("12", "https"))
        ],
        "pages": [
            {"page_id": 1, "url": "u", "html": "<p><b>Aviso<br>texto"},
            {"page_id": 2, "url": "u", "html": None},
        ],
    }


TABLES = _make_tables()


def write_tables(output_dir: Path, tables: dict[str, list[Row]]) -> str:
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
