"""Factories for input rows with sensible defaults. All people, RUTs and messages are fictional."""

from datetime import date, datetime

from tramita.plans.portal.documents import SAFETY_KIT, SIGNED

NOON = datetime(2025, 9, 10, 12)

CATALOGUE = [
    {"requisito": "Riesgos", "documento_cr_carpeta2": SAFETY_KIT},
    {"requisito": "Normas", "documento_cr_carpeta2": SAFETY_KIT},
    {"requisito": "Cierre", "documento_cr_carpeta2": "Finiquito"},
]


def signature(**overrides):
    return {
        "tenant": "norte",
        "rut": "1-9",
        "nombre_del_documento": "kit",
        "tipo_del_documento": SAFETY_KIT,
        "firma_del_colaborador": SIGNED,
        "flog": str(NOON),
        "landed_at": NOON,
    } | overrides


def make_folder_document(**overrides):
    return {
        "tenant": "norte",
        "rut": "1-9",
        "tipo_documento": "Finiquito",
        "nombre_documento": "finiquito.pdf",
        "flog": str(NOON),
        "landed_at": NOON,
    } | overrides


def hire(**overrides):
    return {
        "flow": "alta",
        "rut_trabajador": "1-9",
        "fecha_suscrpcion": "2025-09-01",
    } | overrides


def make_termination(**overrides):
    return {"rut": "1-9", "fechafiniquito": "2025-09-10"} | overrides


def make_listing(**overrides):
    defaults = {"tenant": "norte", "rut": "1-9", "instalacion": "Sur", "cecos": "7"}
    return defaults | {"faceid_enrolado": "SI"} | overrides


def make_transfer(**overrides):
    defaults = {
        "tenant": "norte",
        "instalacion": "Sur",
        "codcecoscr": "7",
        "flog": str(NOON),
    }
    return defaults | {"nombre_archivo": "pago.pdf"} | overrides


def attempt(**overrides):
    return {
        "flow": "alta",
        "rut": "1-9",
        "fecha_contrato": date(2025, 9, 1),
        "estado": "Exitoso",
        "detalle": "",
        "fecha_carga": NOON,
    } | overrides


def result(**overrides):
    """Build a result record that is valid for every route."""
    return {
        "fecha_contrato": "2025-09-01",
        "fecha_finiquito": "2025-09-02",
        "rut": "1-9",
        "estado": "Exitoso",
        "detalle": "",
        "cliente": "norte",
        "dominio": "portal",
        "endpoint": "finiquito",
        "nombre_documento": "finiquito.pdf",
        "fecha_referencia": "2025-09-10",
    } | overrides


def make_post(post_id, route, *results, received_at=NOON):
    return {
        "post_id": post_id,
        "route": route,
        "received_at": received_at,
        "datos": list(results),
    }


def pull(pull_id, body, **overrides):
    defaults = {
        "pull_id": pull_id,
        "tenant": "norte",
        "report": "asistencia",
        "pulled_at": NOON,
    }
    return defaults | {"body": body} | overrides
