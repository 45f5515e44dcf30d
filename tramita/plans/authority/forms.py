"""Build the labour authority's forms from the HR reports.

The only required columns are ``flow`` and ``rut_trabajador`` in the contract report, and ``rut_dv``
in the employee report. Fields whose source column is missing are omitted from the form.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tramita.config import Employer
from tramita.functions.text import contains_any
from tramita.functions.values import sum_amounts, yes_no
from tramita.operators.joins import balanced_join
from tramita.operators.lookup import LookupRule, apply_rules
from tramita.operators.shaping import (
    column_or_default,
    select_existing_columns,
    uppercase_column_names,
    with_constants,
)

# Hire form fields, in the authority's order. The annex form uses a subset of them.
FORM_FIELDS = """
    NOMBRE_EMPRESA RUT_EMPRESA RUT_REP_LEG MAIL_REP_LEG FONO_REP_LEG DOMICILIO_REP_LEG
    COMUNA_CELEBRACION FECHA_SUSCRPCION RUT_TRABAJADOR DNI_TRABAJADOR FECHA_NACIMIENTO NOMBRES
    APELLIDOS SEXO NACIONALIDAD EMAIL_TRABAJADOR TELEFONO REGION COMUNA CALLE NUMERO DPTO
    CAMBIO_DOMICILIO DECLARACION_DISCAPACIDAD NOTIFICACION_DISCAPACIDAD DECLARACION_INVALIDEZ
    NOTIFICACION_INVALIDEZ CARGO_TRABAJADORES FUNCIONES SUBCONTRATACION RUT_EMPRESA_PRINCIPAL EST
    RUT_EMPRESA_USUARIA FAENA_REGION FAENA_COMUNA FAENA_CALLE FAENA_NUMERO FAENA_DPTO SUELDO_BASE
    MONTO_IMPONIBLE MONTO_NO_IMPONIBLE REM_PERIODO_PAGO REM_FORMA_PAGO GRAT_FORMA_PAGO
    REM_Y_ASIGNACIONES TIPO_JORNADA ARTICULO_38 NRO_RESOLUCION FECHA_RESOLUCION DURACION_JORNADA
    TURNOS DISTRIBUCION_JORNADA DIAS_DIST_JOR OTRAS_ESTIPULACIONES TIPO_CONTRATO
    FECHA_INI_RELABORAL FECHA_FIN_RELABORAL
""".split()
HIRE_ONLY_FIELDS = """
    MONTO_NO_IMPONIBLE REM_Y_ASIGNACIONES ARTICULO_38 DURACION_JORNADA DISTRIBUCION_JORNADA
    OTRAS_ESTIPULACIONES
""".split()
ANNEX_FIELDS = [field for field in FORM_FIELDS if field not in HIRE_ONLY_FIELDS]

# Report columns that are renamed on the form; all other column names are only uppercased.
COLUMN_RENAMES = {
    "email": "email_trabajador",
    "cargo": "cargo_trabajadores",
    "nro_dias_dist_jor": "dias_dist_jor",
}

# Fields sourced from the employee report, and the allowances summed into non-taxable pay.
PERSONAL_DATA = (
    "fecha_nacimiento",
    "nombres",
    "apellidos",
    "sexo",
    "nacionalidad",
    "faena_region",
)
ALLOWANCES = ("monto_2", "monto_3")

# Lookup rules for the contract report's coded columns, followed by its 0/1 flag columns.
CONTRACT_RULES = (
    LookupRule("comuna"),
    LookupRule("comuna_celebracion", dictionary="comuna"),
    LookupRule("faena_comuna", dictionary="comuna"),
    LookupRule("rem_periodo_pago"),
    LookupRule("rem_forma_pago"),
    LookupRule("grat_forma_pago"),
    LookupRule("rem_afp"),
    LookupRule("rem_anticipo"),
    LookupRule("rem_salud"),
    LookupRule("tipo_jornada"),
    LookupRule("turnos"),
    LookupRule("tipo_contrato"),
    LookupRule("categoria_contrato"),
    LookupRule("afecto_a"),
)
FLAGS = ("declaracion_discapacidad", "declaracion_invalidez", "est", "subcontratacion")

# Terms declared for every hire.
STANDARD_TERMS = {
    "rem_y_asignaciones": (
        "PAGO MENSUAL POR TRANSFERENCIA, GRATIFICACION ART. 47 DEL CODIGO DEL TRABAJO"
    ),
    "duracion_jornada": 44,
    "otras_estipulaciones": "",
}

# Jobs exempt from Sunday rest under article 38 of the labour code, and the two weekly schedules.
SUNDAY_JOBS = ("guardia", "operador cctv", "recepcionista", "jefe de grupo")
FIVE_DAY_WEEK = "Lunes,Martes,Miercoles,Jueves,Viernes"
SEVEN_DAY_WEEK = "Lunes,Martes,Miercoles,Jueves,Viernes,Sabado,Domingo"


def form_source_columns(columns: Iterable[str]) -> list[str]:
    """Return the contract report columns used to populate a form."""
    form_columns = {field.lower() for field in FORM_FIELDS} - set(PERSONAL_DATA)
    return [
        name
        for name in columns
        if COLUMN_RENAMES.get(name, name) in form_columns or name in ALLOWANCES
    ]


def hire_form(
    hires: DataFrame, code_labels: DataFrame, employer: Employer
) -> DataFrame:
    """Build the new hire form: the annex fields plus allowances and working hours."""
    works_sundays = contains_any(column_or_default(hires, "cargo"), SUNDAY_JOBS)
    terms = {
        "articulo_38": when(works_sundays, "Si").otherwise("No"),
        "distribucion_jornada": when(works_sundays, SEVEN_DAY_WEEK).otherwise(
            FIVE_DAY_WEEK
        ),
        **{name: lit(value) for name, value in STANDARD_TERMS.items()},
    }
    if set(ALLOWANCES) <= set(hires.columns):
        terms["monto_no_imponible"] = sum_amounts(*map(col, ALLOWANCES))
    return _build_contract_form(hires, code_labels, employer, terms)


def annex_form(
    annexes: DataFrame, code_labels: DataFrame, employer: Employer
) -> DataFrame:
    """Build the contract amendment form from contract rows enriched by ``with_employee_data``."""
    return _build_contract_form(annexes, code_labels, employer, {})


def termination_form(terminations: DataFrame, employer: Employer) -> DataFrame:
    """Build the termination form. Source values are passed through unchanged."""
    return terminations.select(
        lit(employer.rut).alias("rut_empresa"),
        "rut",
        "fechaingreso",
        col("fechafiniquito").alias("fecharetiro"),
        col("descripcion_causal").alias("causal"),
        col("causal_finiquito").alias("comentario"),
        "descuento_afc",
    )


def with_employee_data(
    contracts: DataFrame, employees: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Replace stale personal data in contracts with values from the employee report.

    Uses a null-safe left join on the exact RUT. A contract yields one row per matching employee
    record, or one row with null personal data if unmatched; ``employee_match_audit`` reports both
    cases. ``key_counts`` is passed to ``balanced_join``.
    """
    join_key = "rut_trabajador"
    if {"ap_paterno", "ap_materno"} <= set(employees.columns):
        surnames = concat("ap_paterno", lit(" "), "ap_materno")
        employees = employees.withColumn("apellidos", surnames)
    renamed = employees.withColumnsRenamed(
        {"rut_dv": join_key, "region1": "faena_region"}
    )
    employee_data = select_existing_columns(renamed, [join_key, *PERSONAL_DATA])
    contract_data = contracts.drop(*PERSONAL_DATA)
    return balanced_join(
        contract_data,
        employee_data,
        [join_key],
        "left",
        null_safe=True,
        counts=key_counts,
    )


def _build_contract_form(
    contracts: DataFrame,
    code_labels: DataFrame,
    employer: Employer,
    terms: dict[str, Column],
) -> DataFrame:
    rules = [rule for rule in CONTRACT_RULES if rule.column.upper() in FORM_FIELDS]
    decoded = apply_rules(contracts, code_labels, rules)

    def get_notification_date(declaration_column: str) -> Column:
        signing_date = column_or_default(contracts, "fecha_suscrpcion", absent="")
        return when(
            column_or_default(contracts, declaration_column) == "1", signing_date
        ).otherwise("")

    derived_columns = {
        "notificacion_discapacidad": get_notification_date("declaracion_discapacidad"),
        "notificacion_invalidez": get_notification_date("declaracion_invalidez"),
        **{flag: yes_no(col(flag)) for flag in FLAGS if flag in contracts.columns},
        **terms,
    }
    constants = {
        "nombre_empresa": employer.name,
        "rut_empresa": employer.rut,
        "rut_rep_leg": employer.representative_rut,
        "mail_rep_leg": employer.representative_email,
        "fono_rep_leg": employer.representative_phone,
        "domicilio_rep_leg": employer.representative_address,
        "cambio_domicilio": "No",
    }
    form = with_constants(
        decoded.withColumns(derived_columns), constants
    ).withColumnsRenamed(COLUMN_RENAMES)
    return select_existing_columns(uppercase_column_names(form), FORM_FIELDS)
