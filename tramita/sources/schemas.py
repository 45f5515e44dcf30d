"""Declared schemas of the input tables. The HR system sends every value as a string."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def text_schema(names: str | Iterable[str], **types: DataType) -> StructType:
    """Build a schema from column names, using ``StringType`` unless overridden in ``types``."""
    names = names.split() if isinstance(names, str) else names
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


POSTED_RESULT = text_schema(
    """fecha_contrato fecha_finiquito rut estado detalle cliente dominio endpoint instalacion cecos
    tipo_documento nombre_documento fecha_referencia nombre_archivo"""
)

SCHEMAS = {
    "signature_report": text_schema(
        "tenant rut nombre_del_documento tipo_del_documento firma_del_colaborador flog landed_at",
        landed_at=TimestampNTZType(),
    ),
    "folder_report": text_schema(
        "tenant rut tipo_documento nombre_documento flog landed_at",
        landed_at=TimestampNTZType(),
    ),
    "roster_report": text_schema(
        "tenant rut cliente instalacion cecos faceid_enrolado"
    ),
    "transfer_report": text_schema("tenant instalacion codcecoscr nombre_archivo flog"),
    "report_pulls": text_schema(
        "pull_id tenant report pulled_at body",
        pull_id=LongType(),
        pulled_at=TimestampNTZType(),
    ),
    "contract_report": text_schema(
        """flow rut_trabajador dni_trabajador fecha_suscrpcion fecha_ini_relaboral
        fecha_fin_relaboral nombres apellidos sexo nacionalidad fecha_nacimiento email telefono
        region comuna calle numero dpto comuna_celebracion declaracion_discapacidad
        declaracion_invalidez cargo funciones subcontratacion rut_empresa_principal est
        rut_empresa_usuaria faena_comuna faena_calle faena_numero faena_dpto sueldo_base
        monto_imponible monto_2 monto_3 rem_periodo_pago rem_forma_pago grat_forma_pago rem_afp
        rem_anticipo rem_salud tipo_jornada nro_resolucion fecha_resolucion turnos
        nro_dias_dist_jor tipo_contrato categoria_contrato afecto_a"""
    ),
    "employee_report": text_schema(
        "rut_dv nombres ap_paterno ap_materno fecha_nacimiento sexo nacionalidad region1"
    ),
    "termination_report": text_schema(
        "rut fechaingreso fechafiniquito descripcion_causal causal_finiquito afc descuento_afc"
    ),
    "filing_ledger": text_schema(
        "flow id rut fecha_contrato estado detalle fecha_carga",
        fecha_contrato=DateType(),
        fecha_carga=TimestampNTZType(),
    ),
    "result_posts": text_schema(
        "post_id route received_at datos",
        post_id=LongType(),
        received_at=TimestampNTZType(),
        datos=ArrayType(POSTED_RESULT),
    ),
    "requirement_catalogue": text_schema(
        """requisito tipo_flujo modulo tablero documento_cr_carpeta documento_cr_carpeta2
        tablero2 tablero3"""
    ),
    "code_labels": text_schema("dictionary code label"),
}
