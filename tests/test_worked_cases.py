"""Small test cases with hand-computed results, each covering a boundary, a tie and a null.

All people, sites and messages are fictional.
"""

from datetime import date, datetime, timedelta

import pytest

from tests.rows import (
    CATALOGUE,
    NOON,
    attempt,
    make_folder_document,
    hire,
    make_listing,
    make_post,
    result,
    signature,
    make_termination,
    make_transfer,
)
from tests.support import to_sorted_tuples, write_tables
from tramita.jobs import JOBS


def day(month, day_of_month):
    return date(2025, month, day_of_month)


def make_timestamp(month, day_of_month, hour=12):
    return datetime(2025, month, day_of_month, hour)


def filed(rut, contract_date, loaded_at, **overrides):
    return attempt(
        rut=rut, fecha_contrato=contract_date, fecha_carga=loaded_at, **overrides
    )


START_DATES = [
    ("A", "2025-01-01"),
    ("A", "01/01/2025"),
    ("A", "2025-02-07"),
    ("A", "2025-03-09"),
]
START_DATES += [
    ("B", "2025-01-15"),
    ("B", "2025-02-01"),
    ("C", "?"),
    (None, "2025-01-01"),
]
EMPLOYMENT_TABLES = {
    "contract_report": [
        hire(rut_trabajador=rut, fecha_ini_relaboral=start_date)
        for rut, start_date in START_DATES
    ],
    "termination_report": [
        make_termination(
            rut="A", fechafiniquito="2025-01-31", descripcion_causal="plazo"
        ),
        make_termination(
            rut="A", fechafiniquito="2025-01-31", descripcion_causal="acuerdo"
        ),
        make_termination(rut="A", fechafiniquito="2025-03-01"),
        make_termination(
            rut="B", fechafiniquito="2025-02-01", descripcion_causal="renuncia"
        ),
        make_termination(rut="C", fechafiniquito="2025-10-14"),
        make_termination(rut="D", fechafiniquito="2025-10-15"),
    ],
}

SIGNING_DATES = [
    ("A", "2025-09-01"),
    ("A", "01-09-2025"),
    ("B", "2025-09-01"),
    ("C", "2025-09-02"),
]
FILING_TABLES = {
    "contract_report": [
        hire(rut_trabajador=rut, fecha_suscrpcion=signing_date)
        for rut, signing_date in [
            *SIGNING_DATES,
            ("D", "2025-09-30"),
            ("E", None),
            (None, "2025-09-01"),
        ]
    ],
    "filing_ledger": [
        filed("A", day(9, 1), make_timestamp(9, 16)),
        filed("A", day(9, 1), make_timestamp(9, 20), estado="Error"),
        filed("B", day(9, 1), make_timestamp(9, 17)),
        filed("C", day(9, 2), make_timestamp(9, 3), estado="Error"),
        filed("Z", day(8, 31), make_timestamp(9, 1)),
    ],
}

ONBOARDING_DOCUMENTS = [
    make_folder_document(rut="A", tipo_documento=document_type)
    for document_type in (
        "Entrega de EPP",
        "Certificado Curso",
        "Certificado Antecedentes",
        "Cedula Identidad",
        "Capacitacion Uso EPP",
    )
]

SITE_NAMES = [
    {"dictionary": "sitios:norte", "code": code, "label": label}
    for code, label in [("Sur", "S-1"), ("Muelle A", "M-2"), ("Muelle B", "M-1")]
]

# Maps each job name to (input tables, options, expected rows).
CASES = {
    "employment_spells": (
        EMPLOYMENT_TABLES,
        {},
        [
            ("A", day(1, 1), 1, day(1, 31), "terminated", "acuerdo"),
            ("A", day(2, 7), 2, day(3, 1), "terminated", None),
            ("A", day(3, 9), 3, None, "open", None),
            ("B", day(1, 15), 1, day(1, 31), "superseded", None),
            ("B", day(2, 1), 2, day(2, 1), "terminated", "renuncia"),
        ],
    ),
    "continuous_service": (
        EMPLOYMENT_TABLES,
        {"run_date": day(3, 19)},
        [
            ("A", day(1, 1), day(3, 1), 2, 31 + 23),
            ("A", day(3, 9), None, 1, 10),
            ("B", day(1, 15), day(2, 1), 2, 17 + 1),
        ],
    ),
    "monthly_turnover": (
        EMPLOYMENT_TABLES,
        {"since": date(2024, 12, 1), "run_date": day(4, 1)},
        [
            (date(2024, 12, 1), 0, 0, 0, None),
            (day(1, 1), 2, 2, 0, 1.0),
            (day(2, 1), 2, 1, 1, 0.5),
            (day(3, 1), 1, 1, 1, 0.5),
        ],
    ),
    "terminated_still_on_roster": (
        EMPLOYMENT_TABLES
        | {
            "roster_report": [
                *[make_listing(rut=rut) for rut in ("A", "B", "B", "D", None)],
                make_listing(rut="C", instalacion=None, faceid_enrolado=None),
            ]
        },
        {},
        [
            ("norte", "B", day(2, 1), day(2, 1), 1, True),
            ("norte", "C", None, day(10, 14), 0, False),
        ],
    ),
    "contract_terms_history": (
        {
            "contract_report": [
                hire(cargo="Portero", sueldo_base="500"),
                hire(flow="anexo", cargo="Aseo", sueldo_base="400"),
                hire(
                    flow="anexo",
                    fecha_suscrpcion="2025-09-05",
                    cargo="Aseo",
                    sueldo_base="4e2",
                ),
                hire(
                    flow="anexo",
                    fecha_suscrpcion="2025-09-06",
                    cargo="Aseo",
                    sueldo_base="$4",
                ),
            ]
        },
        {},
        [
            ("1-9", day(9, 1), day(9, 6), "Aseo", 400.0, None, None),
            ("1-9", day(9, 6), None, "Aseo", None, None, None),
        ],
    ),
    "expiring_contracts": (
        {
            "contract_report": [
                hire(rut_trabajador=rut, fecha_fin_relaboral=end_date)
                for rut, end_date in [
                    ("A", "2025-11-14"),
                    ("B", "2025-11-15"),
                    ("C", "2025-10-14"),
                    ("D", "2025-10-20"),
                    ("D", None),
                    ("E", "2025-10-20"),
                ]
            ],
            "termination_report": [
                make_termination(rut="E", fechafiniquito="2025-09-01")
            ],
        },
        {},
        [
            ("A", day(9, 1), day(11, 14), 30, "expiring"),
            ("C", day(9, 1), day(10, 14), -1, "lapsed"),
        ],
    ),
    "declared_pay_summary": (
        {
            "contract_report": [
                *[hire(sueldo_base="100", monto_2="5")] * 2,
                hire(rut_trabajador="B", sueldo_base="100", monto_3="x"),
                hire(
                    rut_trabajador="C", sueldo_base="400", fecha_suscrpcion="2025-09-30"
                ),
                hire(rut_trabajador="D", sueldo_base="$9"),
                hire(rut_trabajador="E", fecha_suscrpcion=None),
            ]
        },
        {},
        [
            (None, None, 1, 1, None, None, 0.0),
            (day(9, 1), None, 4, 1, 600.0, 100.0, 5.0),
        ],
    ),
    "latest_worker_documents": (
        {
            "folder_report": [
                *[
                    make_folder_document(nombre_documento=name)
                    for name in ("a", "b", "b", None)
                ],
                make_folder_document(nombre_documento="z", flog="2025-09-10 11:59:59"),
                make_folder_document(rut=None),
            ]
        },
        {},
        [("norte", "1-9", "finiquito", "b", NOON, 4, 35)],
    ),
    "unsigned_documents": (
        {
            "signature_report": [
                *[signature(rut=rut, tipo_del_documento=None) for rut in "AB"],
                *[
                    signature(
                        rut=rut,
                        tipo_del_documento=None,
                        firma_del_colaborador=status,
                        flog=str(logged_at),
                    )
                    for rut, status, logged_at in [
                        ("A", "Enviado", NOON),
                        ("B", "Enviado", make_timestamp(9, 1)),
                        ("B", None, make_timestamp(10, 5)),
                        ("B", "Enviado", make_timestamp(10, 6)),
                        ("B", "Visto", make_timestamp(10, 6)),
                    ]
                ],
            ]
        },
        {},
        [("norte", "B", None, "kit", make_timestamp(10, 5), "Visto", 10)],
    ),
    "hire_signature_lag": (
        {
            "contract_report": [
                hire(),
                hire(),
                hire(rut_trabajador="B"),
                hire(rut_trabajador=None),
            ],
            "signature_report": [
                *[
                    signature(flog=str(logged_at))
                    for logged_at in (
                        make_timestamp(8, 24),
                        make_timestamp(8, 25, 9),
                        make_timestamp(8, 25),
                    )
                ],
                signature(
                    tipo_del_documento="Contrato", flog=str(make_timestamp(10, 31))
                ),
                signature(rut="B", flog=str(make_timestamp(11, 1))),
            ],
        },
        {},
        [
            (
                "1-9",
                day(9, 1),
                make_timestamp(10, 31),
                make_timestamp(8, 25, 9),
                60,
                -7,
            ),
            ("B", day(9, 1), *[None] * 4),
        ],
    ),
    "exit_paperwork_check": (
        {
            "termination_report": [
                make_termination(),
                make_termination(rut="B"),
                make_termination(rut=None),
            ],
            "folder_report": [
                *[
                    make_folder_document(flog=str(logged_at))
                    for logged_at in (make_timestamp(9, 8), make_timestamp(9, 12))
                ],
                make_folder_document(
                    tipo_documento="CARTAS DESPIDO", flog=str(make_timestamp(10, 10))
                ),
                make_folder_document(rut="B", flog=str(make_timestamp(10, 11))),
            ],
        },
        {},
        [
            (
                "1-9",
                day(9, 10),
                make_timestamp(9, 8),
                make_timestamp(10, 10),
                "CARTAS DESPIDO",
                True,
            ),
            ("B", day(9, 10), None, None, None, False),
        ],
    ),
    "worker_requirement_gaps": (
        {
            "roster_report": [
                make_listing(rut=rut) for rut in ("A", "B", "B", "C", None)
            ],
            "signature_report": [
                signature(rut="A"),
                signature(rut="B", tenant="sur"),
                signature(rut="C", firma_del_colaborador=None),
            ],
            "requirement_catalogue": CATALOGUE[1:],
        },
        {},
        [("norte", "B", "Normas", True), ("norte", "C", "Normas", False)],
    ),
    "site_compliance_scorecard": (
        {
            "roster_report": [
                *[
                    make_listing(rut="A", instalacion=site)
                    for site in ("Este", "Sur", "Sur", None)
                ],
                make_listing(rut="B", instalacion=None, faceid_enrolado="si"),
            ],
            "signature_report": [
                signature(rut="A"),
                signature(rut="A", tipo_del_documento="Contrato"),
            ],
            "folder_report": ONBOARDING_DOCUMENTS
            + [document | {"rut": "B"} for document in ONBOARDING_DOCUMENTS],
        },
        {},
        [
            ("norte", None, 2, 1, 1, 0.5, 3),
            ("norte", "Este", 1, 1, 1, 1.0, 1),
            ("norte", "Sur", 1, 1, 1, 1.0, 1),
        ],
    ),
    "sites_without_transfer": (
        {
            "roster_report": [
                make_listing(instalacion=site) for site in ("Sur", " súr", "Este", None)
            ],
            "transfer_report": [
                make_transfer(flog=flog)
                for flog in (
                    "2025-07-31 23:59:59",
                    "2025-08-32 10:00:00",
                    "2025-09-01 00:00:00",
                )
            ],
        },
        {},
        [
            ("norte", "ESTE", day(9, 1), "Septiembre 2025"),
            ("norte", "SUR", day(8, 1), "Agosto 2025"),
        ],
    ),
    "shared_staff_site_groups": (
        {
            "roster_report": [
                *[
                    make_listing(rut=rut, instalacion=site)
                    for rut, site in ("Xb", "XC", "Yc", "Ya")
                ],
                *[make_listing(rut=None, instalacion=site) for site in "ad"],
                make_listing(rut="X", instalacion="d", tenant="sur"),
            ]
        },
        {},
        [
            *[("norte", site, "A", 3, 2) for site in "ABC"],
            ("norte", "D", "D", 1, 0),
            ("sur", "D", "D", 1, 1),
        ],
    ),
    "portal_uploads_pending": (
        {
            "folder_report": [
                *[make_folder_document(rut=rut) for rut in ("1.-9", "B", "B", None)],
                make_folder_document(rut="C", flog="2025-10-01 00:00:00"),
            ],
            "result_posts": [
                *[
                    make_post(
                        1,
                        "portal",
                        result(),
                        result(rut="B", estado="Error"),
                        result(rut=None),
                    )
                ]
                * 2,
                make_post(2, "portal", result(rut="B", fecha_referencia="2025-09-11")),
            ],
        },
        {},
        [
            ("norte", "finiquito", None, "finiquito.pdf", day(9, 10), 0, None),
            ("norte", "finiquito", "B", "finiquito.pdf", day(9, 10), 1, NOON),
        ],
    ),
    "site_uploads_pending": (
        {
            "roster_report": [make_listing(), make_listing(), make_listing(rut=None)],
            "transfer_report": [
                make_transfer(),
                make_transfer(codcecoscr=None, flog="2025-09-30 23:59:59"),
                make_transfer(nombre_archivo="late", flog="2025-10-01 00:00:00"),
                make_transfer(nombre_archivo="undated", flog="ayer"),
            ],
            "result_posts": [
                make_post(
                    1,
                    "portal",
                    result(endpoint="asistencia", instalacion="Sur", cecos="7"),
                    result(
                        endpoint="asistencia", instalacion="Sur", cecos="7", rut=None
                    ),
                    result(endpoint="transferencias", instalacion="Sur", cecos="7"),
                    result(
                        endpoint="transferencias", instalacion="Sur", estado="Error"
                    ),
                )
            ],
        },
        {},
        [
            ("norte", "asistencia", "Sur", "7", None, None, False, 0, None),
            ("norte", "liquidaciones", "Sur", "7", None, None, False, 0, None),
            ("norte", "transferencias", "Sur", None, None, "pago.pdf", False, 1, NOON),
            ("norte", "transferencias", "Sur", "7", None, "undated", True, 0, None),
        ],
    ),
    "unexpected_portal_successes": (
        {
            "folder_report": [make_folder_document(rut=rut) for rut in "AB"],
            "result_posts": [
                make_post(
                    1, "portal", *[result(rut=rut) for rut in ("A", "B", "C", None)]
                ),
                make_post(
                    2, "portal", result(rut="A"), received_at=make_timestamp(9, 10, 23)
                ),
                make_post(
                    3, "portal", result(rut="B"), received_at=make_timestamp(9, 11, 0)
                ),
            ],
        },
        {},
        [
            ("norte", "finiquito", rut, "finiquito.pdf", day(9, 10), *rest)
            for rut, *rest in [
                ("B", 1, 2, NOON, make_timestamp(9, 11, 0), "uploaded_again"),
                ("C", 0, 1, NOON, NOON, "no_document"),
            ]
        ],
    ),
    "uncatalogued_document_types": (
        {
            "folder_report": [
                *[
                    make_folder_document(tipo_documento=document_type)
                    for document_type in ("Finiquito", " FINIQUÍTO", None)
                ],
                make_folder_document(tipo_documento=None, tenant="sur"),
            ],
            "requirement_catalogue": [
                *CATALOGUE,
                {"requisito": "x", "documento_cr_carpeta2": "finiquito"},
            ],
        },
        {},
        [
            ("folder_report", None, 2, 2, None),
            ("folder_report", " FINIQUÍTO", 1, 1, "Finiquito"),
        ],
    ),
    "site_alias_suggestions": (
        {
            "roster_report": [
                *[
                    make_listing(instalacion=site)
                    for site in ("Sur", "súr", "Muelle", "Muell", None)
                ],
                make_listing(tenant="sur", instalacion="Muelle"),
            ],
            "transfer_report": [make_transfer(instalacion="Muelle")],
            "code_labels": SITE_NAMES,
        },
        {},
        [
            ("norte", "Muell", 1, None, None, None),
            ("norte", "Muelle", 2, "Muelle A", "M-2", 2),
            ("norte", "súr", 1, "Sur", "S-1", 0),
        ],
    ),
    "worker_identity_clusters": (
        {
            "contract_report": [
                hire(rut_trabajador="B", email=" Ana@x.example", telefono="1"),
                hire(rut_trabajador="A", email="ana@x.example"),
                hire(rut_trabajador="C", telefono="1", email=""),
                hire(rut_trabajador="D", dni_trabajador="1", email=""),
                *[hire(rut_trabajador=f"M{n}", telefono="ten") for n in range(10)],
                *[
                    hire(rut_trabajador=f"N{n:02}", telefono="eleven")
                    for n in range(11)
                ],
            ]
        },
        {},
        [
            *[(rut, "A", 3) for rut in "ABC"],
            ("D", "D", 1),
            *[(f"M{n}", "M0", 10) for n in range(10)],
            *[(f"N{n:02}", f"N{n:02}", 1) for n in range(11)],
        ],
    ),
    "near_duplicate_employees": (
        {
            "employee_report": [
                {
                    "rut_dv": rut,
                    "nombres": name,
                    "ap_paterno": "Soto",
                    "fecha_nacimiento": birth_date,
                }
                for rut, name, birth_date in [
                    ("A", "María", "1990-05-01"),
                    ("B", "MARIA", "01/05/1990"),
                    ("C", "Mariana", "1990-05-01"),
                    ("D", "Marianas", "1990-05-01"),
                    ("E", None, "1990-05-01"),
                    ("F", "María", "1900-01-01"),
                    ("G", "María", "1900-01-01"),
                ]
            ]
        },
        {},
        [("A", "B"), ("A", "C"), ("B", "C"), ("C", "D")],
    ),
    "payslip_sites": (
        {
            "roster_report": [
                *[
                    make_listing(rut=rut, cliente=entity)
                    for rut, entity in ("AX", "BX", "CY")
                ],
                make_listing(instalacion=None, faceid_enrolado="NO"),
            ],
            "requirement_catalogue": [
                {"requisito": "Sueldos", "tablero": "Liquidaciones"}
            ],
            "code_labels": SITE_NAMES,
        },
        {"run_date": day(1, 1)},
        [
            (
                "norte",
                None,
                "7",
                None,
                "Liquidaciones",
                "Sueldos",
                "Diciembre 2024",
                None,
            ),
            *[
                (
                    "norte",
                    "Sur",
                    "7",
                    None,
                    "Liquidaciones",
                    "Sueldos",
                    "Diciembre 2024",
                    "S-1",
                )
            ]
            * 2,
        ],
    ),
    "bank_transfer_proofs": (
        {
            "transfer_report": [
                *[make_transfer(flog="ayer")] * 2,
                make_transfer(tenant="sur", flog=None),
            ],
            "requirement_catalogue": [
                {"requisito": "Pago", "documento_cr_carpeta": "TRANSFERENCIA"}
            ],
            "code_labels": SITE_NAMES,
        },
        {},
        [
            (
                tenant,
                "Sur",
                "7",
                None,
                None,
                "TRANSFERENCIA",
                "pago.pdf",
                "Pago",
                flog,
                site,
            )
            for tenant, flog, site in [
                *[("norte", "ayer", "S-1")] * 2,
                ("sur", None, "Sur"),
            ]
        ],
    ),
    "pending_form_defects": (
        {
            "contract_report": [
                hire(
                    email="a@x.example", sueldo_base="1", comuna="7", faena_comuna=" 7"
                )
                | overrides
                for overrides in [
                    {},
                    {"email": " ", "sueldo_base": "$1"},
                    {"fecha_suscrpcion": "?"},
                    {"rut_trabajador": None},
                    {"rut_trabajador": "1-8", "comuna": None},
                    {"flow": "anexo", "email": None},
                ]
            ],
            "employee_report": [{"rut_dv": "1-9"}, {"rut_dv": "1-8"}],
            "code_labels": [{"dictionary": "comuna", "code": "7", "label": "VILLA"}],
            "filing_ledger": [attempt(flow="anexo")],
        },
        {},
        [
            ("alta", None, day(9, 1), "no_employee"),
            ("alta", None, day(9, 1), "no_rut"),
            ("alta", "1-8_2025-09-01", day(9, 1), "invalid_rut"),
            ("alta", "1-8_2025-09-01", day(9, 1), "unknown_comuna"),
            ("alta", "1-9_", None, "unreadable_date"),
            ("alta", "1-9_2025-09-01", day(9, 1), "no_email"),
            ("alta", "1-9_2025-09-01", day(9, 1), "unreadable_pay"),
        ],
    ),
    "refiling_risks": (
        {
            "contract_report": [
                hire(rut_trabajador=rut) for rut in ("1-K", "2-7", "3-5", None)
            ]
            + [hire(rut_trabajador="3-5", fecha_suscrpcion="2025-09-02")],
            "filing_ledger": [
                filed("01-k", day(9, 11), NOON),
                filed("1K", day(9, 11), NOON),
                filed("2-7", day(9, 12), NOON),
                filed("3-5", day(9, 2), NOON),
            ],
        },
        {},
        [("alta", "1-K_2025-09-01", "01-k_2025-09-11", 10)],
    ),
    "ledger_reconciliation": (
        FILING_TABLES,
        {},
        [
            ("alta", None, 0, 0, 1, 0),
            ("alta", day(8, 1), 0, 0, 0, 1),
            ("alta", day(9, 1), 2, 1, 1, 0),
        ],
    ),
    "filing_delay_by_month": (
        FILING_TABLES,
        {},
        [("alta", day(9, 1), 4, 2, 1, 15, 16)],
    ),
    "daily_filing_backlog": (
        FILING_TABLES,
        {"since": day(9, 16), "run_date": day(9, 18)},
        [
            ("alta", day(9, 16), 0, 1, 2),
            ("alta", day(9, 17), 0, 1, 1),
            *[
                (flow, day(9, n), 0, 0, 0)
                for flow in ("anexo", "baja")
                for n in (16, 17)
            ],
        ],
    ),
    "double_filings": (
        {
            "filing_ledger": [
                filed(rut, day(9, 1), NOON + timedelta(seconds=seconds), estado=status)
                for rut, seconds, status in [
                    ("A", 0, "OK"),
                    ("A", 60, "OK"),
                    ("B", -5, "Error"),
                    ("B", 0, "OK"),
                    ("B", 61, "OK"),
                    ("B", 61, "Error"),
                    ("B", 3600, "Error"),
                ]
            ]
        },
        {},
        [("alta", "B_2025-09-01", NOON, 2, 1, make_timestamp(9, 10, 13))],
    ),
    "unregistered_rostered_workers": (
        {
            "roster_report": [
                make_listing(rut=rut)
                for rut in ("A", "C", "C", "D", "E", "F", "G", None)
            ],
            "contract_report": [
                *FILING_TABLES["contract_report"],
                hire(rut_trabajador="F", fecha_suscrpcion="2025-10-16"),
                hire(rut_trabajador="G", fecha_suscrpcion="2025-10-15"),
            ],
            "filing_ledger": FILING_TABLES["filing_ledger"],
            "result_posts": [
                make_post(
                    1,
                    "alta",
                    result(rut="D", fecha_contrato="2025-09-30"),
                    result(
                        rut="C",
                        fecha_contrato="2025-09-02",
                        estado="Error",
                        detalle="No",
                    ),
                    received_at=make_timestamp(9, 3),
                )
            ],
        },
        {},
        [
            (
                "norte",
                "C",
                "C_2025-09-02",
                day(9, 2),
                "failed",
                make_timestamp(9, 3),
                "No",
            ),
            ("norte", "E", "E_", None, "never_tried", None, None),
            ("norte", "F", None, None, "no_hire", None, None),
            ("norte", "G", "G_2025-10-15", day(10, 15), "never_tried", None, None),
        ],
    ),
    "worker_dossiers": (
        {
            "roster_report": [
                make_listing(),
                make_listing(),
                make_listing(instalacion=None),
                make_listing(rut=None),
            ],
            "contract_report": [hire(), hire(fecha_suscrpcion=None)],
            "termination_report": [make_termination(rut="B")],
            "filing_ledger": [attempt(), attempt(fecha_carga=make_timestamp(9, 11))],
            "folder_report": [
                make_folder_document(),
                make_folder_document(),
                make_folder_document(nombre_documento=None),
            ],
            "result_posts": [
                make_post(1, "portal", result(), result(nombre_documento=None))
            ],
        },
        {},
        [
            (
                "1-9",
                [("norte", None), ("norte", "Sur")],
                [("alta", None, None), ("alta", day(9, 1), NOON)],
                [("norte", "finiquito", 2, 1, NOON)],
            ),
            ("B", [], [("baja", day(9, 10), None)], []),
        ],
    ),
}


def run_case(spark, folder, name):
    tables, options, _ = CASES[name]
    return to_sorted_tuples(
        JOBS[name](spark, write_tables(folder, **tables), **options)
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcome, name):
    assert outcome() == CASES[name][2]


def test_dossier_for_placeholder_rut_ignores_duplicates_and_null_worker_keys(
    spark, tables
):
    names = [None, "finiquito.pdf", *(f"{n}.pdf" for n in range(200))]
    documents = [
        make_folder_document(rut=rut, nombre_documento=n)
        for rut in ("1-9", None)
        for n in names
    ]
    data_dir = tables(
        folder_report=documents * 2,
        roster_report=[make_listing(instalacion=None), make_listing(rut=" ")] * 200,
        contract_report=[hire(rut_trabajador=None)],
        result_posts=[
            make_post(1, "portal", result(), result(rut="2-7"), result(rut=None))
        ]
        * 2,
    )
    assert to_sorted_tuples(JOBS["worker_dossiers"](spark, data_dir)) == [
        ("1-9", [("norte", None)], [], [("norte", "finiquito", 202, 1, NOON)])
    ]


def test_unmapped_codes_strict_mode_raises_with_most_frequent_code(spark, tables):
    data_dir = tables(contract_report=[hire(afecto_a="9"), hire(afecto_a="9")])
    with pytest.raises(ValueError, match="afecto_a = '9'"):
        JOBS["unmapped_codes"](spark, data_dir, strict=True)
