"""Small edge-case input tables with many ties, boundary values, nulls and misspellings.

All data is synthetic, including the names, contact details and corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tramita.plans.authority.forms import CONTRACT_RULES, FLAGS
from tramita.plans.landing.pulls import REPORT_COLUMNS
from tramita.plans.portal.documents import FOLDERS, SAFETY_KIT, SIGNED

TENANTS = ["norte", "norte", "norte", "Ñu/ble *[x]}", "", "007"]
RUTS = [
    *[
        "1-9",
        "1-9",
        " 1-9\xa0",
        "01-9",
        "19",
        "1-8",
        "6-K",
        "6-k",
        "12.345.678-5",
        "12345678-5",
    ],
    *[
        ". 12345678-5",
        "300015149-0",
        "1234567890-3",
        "2-7",
        "3-5",
        "4-3",
        "",
        "..",
        None,
    ],
]
SITES = [
    *[
        "Peñalolén",
        "PENALOLEN ",
        "Peñalolen",
        "Penalolem",
        "Pnalolem",
        "Pnalolm",
        "Sur",
    ],
    *["Sus", "S", "Planta 😀", "Planta", "", None],
]
FILE_NAMES = ["a.pdf", "b.pdf", "B.pdf", "", 'di "sí"\n\\', "😀.pdf", "￮.pdf", None]
DAYS = [
    date(2025, 9, 7) + timedelta(days=offset)
    for offset in (
        -700,
        -616,
        -615,
        -61,
        -60,
        -31,
        -30,
        -11,
        -10,
        -8,
        -7,
        -6,
        -1,
        0,
        0,
        0,
        1,
        7,
        8,
    )
    + (10, 23, 24, 30, 37, 38, 68, 69)
]
TIMES = ["00:00:00", "00:30:00", "12:00:00", "23:59:59"]
INVALID_DATES = [
    None,
    "",
    "por definir",
    "2025-02-30",
    "0000-01-01",
    "1-9-2025",
    "٢٠٢٥-٠٩-٠١",
]
BOUNDARY_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
]
MALFORMED_TIMESTAMPS = [
    *[
        "2025-09-31 10:00:00",
        "2025-09-10",
        " 2025-09-10 10:00:00",
        "2025-09-10 10:00:00\n",
        "",
    ],
    *[
        "2025-09-10T10:00:00",
        "2025-09-10 24:00:00",
        "2025-09-10 23:59:60",
        "0000-09-10 10:00:00",
    ],
]
INVALID_AMOUNTS = ["25,000", "5d", "NaN", "1e999"]
AMOUNTS = [
    "500000",
    "500000",
    "500001",
    " 7.5\t",
    "+.5e3",
    "-3.",
    "0",
    *INVALID_AMOUNTS,
]
CODES = ["1", "1", "2", " 2\xa0", "01", "é", "é", "e", "E", "Uno", "", None]
STATES = [
    "Exitoso",
    "\xa0OK\n",
    "terminado",
    *["Error"] * 6,
    "error",
    "Error ",
    "No exitoso",
    "",
]
DETAILS = [
    *[
        "Ya tienes una relación laboral vigente (7)",
        "ya tienes una relacion laboral vigente",
        "",
    ],
    *[
        "Código 12 \t falló\ntraza 1",
        " CODIGO 7 FALLO ",
        "CODIGO 7 FALLO ́",
        "\nsolo traza",
    ],
]
SECONDS = [
    0,
    0,
    1,
    59,
    60,
    60.000001,
    120,
    180.000002,
    900,
    1800,
    3600,
    3600.000001,
    5400.000002,
]
FOLDER_TYPES = [
    *FOLDERS.endpoint_by_type(),
    "Finiquito",
    "finiquito ",
    "Finíquito",
    "Otro",
    None,
]
INVALID_BODIES = [
    None,
    "",
    "null",
    "7",
    '"x"',
    "[0]",
    "[null]",
    "[[]]",
    "<html>",
    "{'a': 1}",
    "[{}] x",
]


class EdgeCaseTableGenerator:
    """Generates rows from the small value pools above so that keys and timestamps often collide."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ruts = RUTS + [
            f"{number}-{number % 10}" for number in range(100, 100 + seed % 4 * 15)
        ]

    def all_tables(self) -> dict[str, list[dict]]:
        """Generate rows for every input table, keyed by table name."""
        folders = self._rows(900, self._folder) + self._malformed(
            self._folder, "sin hora"
        )
        posts = [self._post(post_id, folders) for post_id in range(400)]
        signatures = self._rows(700, self._signature) + self._malformed(
            self._signature, "007"
        )
        return {
            "signature_report": signatures,
            "folder_report": folders,
            "roster_report": self._rows(60, self._listing),
            "transfer_report": self._rows(60, self._transfer),
            "report_pulls": [self._pull(pull_id) for pull_id in range(200)],
            "contract_report": self._rows(250, self._contract),
            "employee_report": self._rows(40, self._employee),
            "termination_report": self._rows(50, self._termination),
            "filing_ledger": [row for _ in range(250) for row in self._attempts()],
            "result_posts": posts + self.random.sample(posts, 60),
            "requirement_catalogue": self._catalogue(),
            "code_labels": self._code_labels(),
        }

    def _rows(self, count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + self.random.sample(rows, count // 8)

    def _malformed(self, make_row, tenant):
        return [
            make_row() | {"tenant": tenant, "flog": flog}
            for flog in MALFORMED_TIMESTAMPS
        ]

    def _flog(self):
        if self.random.random() < 0.04:
            return self.pick([None, *BOUNDARY_TIMESTAMPS])
        return f"{self.pick(DAYS)} {self.pick(TIMES)}"

    def _moment(self, day=None):
        midnight = datetime.combine(day or self.pick(DAYS), datetime.min.time())
        return midnight + timedelta(seconds=self.pick(SECONDS))

    def _loose(self, days=DAYS):
        if self.random.random() < 0.15:
            return self.pick([*INVALID_DATES, "0001-01-01", "31/12/9999"])
        date_formats = [
            "%Y-%m-%d",
            "%d-%m-%Y",
            "\xa0%d/%m/%Y 9:30",
            "%Y/%m-%dT00",
            "%Y-%m-%d99",
        ]
        return self.pick(days).strftime(self.pick(date_formats))

    def _logged(self):
        landed_at = self._moment(
            self.pick([*DAYS, date(2025, 10, 15), date(2025, 10, 16)])
        )
        tenant = self.pick(TENANTS)
        rut = self.pick(self.ruts)
        return {
            "tenant": tenant,
            "rut": rut,
            "flog": self._flog(),
            "landed_at": landed_at,
        }

    def _signature(self):
        return self._logged() | {
            "nombre_del_documento": self.pick([SAFETY_KIT, "c", None]),
            "tipo_del_documento": self.pick(
                [SAFETY_KIT, "Contrato", "AnexoPersonalizado", None]
            ),
            "firma_del_colaborador": self.pick([*[SIGNED] * 3, "Por Firmar", "", None]),
        }

    def _folder(self):
        doc_type = self.pick(FOLDER_TYPES)
        file_name = self.pick(FILE_NAMES)
        return self._logged() | {
            "tipo_documento": doc_type,
            "nombre_documento": file_name,
        }

    def _listing(self):
        return {
            "tenant": self.pick(TENANTS),
            "rut": self.pick(self.ruts),
            "cliente": self.pick(["A", "B", None]),
            "instalacion": self.pick(SITES),
            "cecos": self.pick(["1", "2", None]),
            "faceid_enrolado": self.pick(["SI", "SI", "si", "NO", None]),
        }

    def _transfer(self):
        return {
            "tenant": self.pick([*TENANTS, "solo pagos"]),
            "instalacion": self.pick(SITES),
            "codcecoscr": self.pick(["1", None]),
            "nombre_archivo": self.pick(FILE_NAMES),
            "flog": self.pick(
                [self._flog(), self._flog(), self.pick(MALFORMED_TIMESTAMPS)]
            ),
        }

    def _pull(self, pull_id):
        report = self.pick([*REPORT_COLUMNS, "asistencia", "asistencia", "otro"])
        format_key = self.pick(
            [str, str.upper, lambda key: key.replace("_", " ").replace("o", "Ó") + "."]
        )
        columns = REPORT_COLUMNS.get(report, ["rut"])[self.pick([0] * 9 + [1]) :]

        def make_record():
            values = self._listing() | {
                "cecos": self.pick(["1", 2, -3, True, 2.5, [1], {"a": 1}])
            }
            pairs = [
                (format_key(name), values.get(name, self.pick(FILE_NAMES)))
                for name in columns
            ]
            pairs = [pair for pair in pairs if self.random.random() < 0.95]
            extras = [
                (format_key("rut"), self.pick(self.ruts)),
                ("R.U.T", "1-9"),
                ("Nº ü", 1),
                ("", 1),
            ]
            pairs += [pair for pair in extras if self.random.random() < 0.05]
            return (
                "{"
                + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs)
                + "}"
            )

        json_array = (
            "[" + ", ".join(make_record() for _ in range(self.pick([0, 1, 2, 5]))) + "]"
        )
        malformed_bodies = [
            json_array[:-1],
            json_array + "]",
            f"{make_record()}, {make_record()}",
            f"[{make_record()}, 1]",
            "{}",
            "[{}]",
        ]
        valid_bodies = [
            json_array,
            json_array,
            json_array,
            f" \n{json_array}\t",
            f" {make_record()}",
        ]
        return {
            "pull_id": pull_id,
            "tenant": self.pick(TENANTS),
            "report": report,
            "pulled_at": self._moment(self.pick(DAYS[-2:])),
            "body": self.pick(
                [*valid_bodies, self.pick(malformed_bodies), self.pick(INVALID_BODIES)]
            ),
        }

    def _contract(self):
        def make_contact():
            has_value = self.random.random() < 0.12
            return (
                str(self.random.randrange(60))
                if has_value
                else self.pick(["sin dato", " ", None])
            )

        return {
            "flow": self.pick(
                ["alta", "alta", "alta", "anexo", "anexo", "baja", "ALTA"]
            ),
            "rut_trabajador": self.pick(self.ruts),
            "fecha_suscrpcion": self._loose(),
            "fecha_ini_relaboral": self._loose(),
            "fecha_fin_relaboral": self._loose(),
            "nombres": "stale",
            "email": self.pick([make_contact(), make_contact(), "SIN DATO "]),
            "telefono": make_contact(),
            "dni_trabajador": make_contact(),
            "cargo": self.pick(
                ["GUARDIA", "Operador CCTV 2", "Operador de CCTV", "Aseo", None]
            ),
            **{
                name: self.pick([*AMOUNTS, None])
                for name in ("sueldo_base", "monto_2", "monto_3")
            },
            **{flag: self.pick(["0", "1", " 1", "", None]) for flag in FLAGS},
            **{rule.column: self.pick(CODES) for rule in CONTRACT_RULES},
            **self.pick(
                [{}, dict.fromkeys(["cargo", "sueldo_base", "turnos", "tipo_contrato"])]
            ),
        }

    def _employee(self):
        return {
            "rut_dv": self.pick(self.ruts),
            "nombres": self.pick(["Añá", " ana", "Anna", "Hanna", "", None]),
            "ap_paterno": self.pick(["Soto", "SOTO", "Sotto", "Oto", None]),
            "ap_materno": self.pick(["y", "Paz", " ", None]),
            "fecha_nacimiento": self._loose(
                [date(1990, 2, 1), date(1990, 2, 1), date(1900, 1, 1)]
            ),
            "sexo": self.pick(["F", "M", None]),
            "region1": self.pick(["Sur", None]),
        }

    def _termination(self):
        return {
            "rut": self.pick(self.ruts),
            "fechaingreso": self._loose(),
            "fechafiniquito": self._loose(),
            "descripcion_causal": self.pick(["Renuncia", "Despido", None]),
            "causal_finiquito": self.pick(FILE_NAMES),
            "descuento_afc": self.pick(AMOUNTS),
        }

    def _attempts(self):
        flow = self.pick(["alta", "alta", "anexo", "baja", "otro"])
        rut = self.pick(self.ruts) or ""
        contract_date = self.pick([*DAYS, date(1, 1, 1)])
        load_date = self.pick(DAYS)
        default_result = self.pick(STATES), self.pick(DETAILS)
        for _ in range(self.pick([1, 1, 3, 6])):
            state, detail = self.pick(
                [
                    default_result,
                    default_result,
                    (self.pick(STATES), self.pick(DETAILS)),
                ]
            )
            yield {
                "flow": flow,
                "id": self.pick(
                    [*[f"{rut}_{contract_date}"] * 8, None, None, f"{rut}_", ""]
                ),
                "rut": rut,
                "fecha_contrato": contract_date,
                "estado": state,
                "detalle": detail,
                "fecha_carga": self._moment(load_date),
            }

    def _post(self, post_id, folders):
        def make_result():
            document = self.pick(folders[:150])
            flog = document["flog"] or "2025-09-07 00:00:00"
            iso_timestamp = flog.replace(" ", "T") + ".123456"
            fields = {
                "fecha_contrato": str(self.pick(DAYS)),
                "fecha_finiquito": str(self.pick(DAYS)),
                "rut": document["rut"],
                "estado": self.pick(STATES),
                "detalle": self.pick(DETAILS),
                "cliente": document["tenant"],
                "dominio": self.pick(["uno", "uno", "uno", "dos"]),
                "endpoint": FOLDERS.endpoint_by_type().get(
                    document["tipo_documento"], "kpr"
                ),
                "instalacion": self.pick([None, None, "Sur"]),
                "nombre_documento": document["nombre_documento"],
                "fecha_referencia": self.pick([flog, flog[:10], iso_timestamp]),
            }
            invalid_value = self.pick(
                [None, *INVALID_DATES, f"{flog}.1234567", f"{flog}Z", f"{flog[:10]}\n"]
            )
            corrupted = fields | dict.fromkeys(
                self.random.sample(sorted(fields), 3), invalid_value
            )
            return self.pick([*[fields] * 40, corrupted, corrupted, None])

        results = [make_result() for _ in range(self.pick([0, 1, 1, 2, 3, 12]))]
        return {
            "post_id": post_id,
            "route": self.pick(["alta", "anexo", "baja", *["portal"] * 4, "Alta"]),
            "received_at": self._moment(self.pick(DAYS[12:])),
            "datos": self.pick([*[results] * 12, results * 2, None]),
        }

    def _catalogue(self):
        requirement_doc_types = [
            *[("Riesgos", SAFETY_KIT), ("Normas", SAFETY_KIT), ("Normas", "Contrato")],
            *[("Salida", "CARTAS DESPIDO"), ("Salida", "RENUNCIA VOLUNTARIA")],
            *[
                ("Riesgos", "Finiquito"),
                ("Cierre", "FINIQUITO"),
                ("Equipo", "Entrega de EPP"),
            ],
            *[
                ("Equipo", "Entrega de EPP"),
                ("Identidad", "Cedula Identidad"),
                ("Suelto", None),
            ],
        ]
        rows = [
            {
                "requisito": requirement,
                "documento_cr_carpeta2": doc_type,
                "modulo": str(index),
            }
            for index, (requirement, doc_type) in enumerate(requirement_doc_types)
        ]
        attendance = {"requisito": "Libro", "documento_cr_carpeta": "Asistencia"}
        return [
            *rows,
            attendance,
            attendance | {"requisito": "Marcas", "tablero": "Liquidaciones"},
        ]

    def _code_labels(self):
        labels_by_code = {
            "1": "Uno",
            "2": "Dós",
            "é": "Tilde",
            "e": "Llana",
            "": "Vacío",
        }
        dictionaries = {
            rule.dictionary_name: labels_by_code for rule in CONTRACT_RULES
        } | {
            "zona": {"Uno": "Centro", "Dos": "Costa"},
            "sitios:norte": {
                "Peñalolén": "N-1",
                "Sur": "N-2",
                "SUR": "N-3",
                "Planta": "N-4",
            },
            "sitios:": {"S": "V-1"},
        }
        return [
            {"dictionary": name, "code": code, "label": label}
            for name, labels in dictionaries.items()
            for code, label in labels.items()
        ]
