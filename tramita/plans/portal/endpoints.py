"""One job per portal endpoint.

Each job runs the monthly filing for a single endpoint. It publishes the same tables as the full
run, but returns the endpoint's records for all tenants instead of the summary.
"""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tramita.plans.portal.monthly_run import FeedOptions, run_portal_filing


def _run_endpoint(
    spark: SparkSession, data_dir: str, endpoint: str, options: FeedOptions
) -> DataFrame:
    return run_portal_filing(spark, data_dir, endpoints=[endpoint], **options).records(
        endpoint
    )


def signed_safety_kits(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish last month's signed risk-prevention kits, one row per kit and requirement."""
    return _run_endpoint(spark, data_dir, "kpr", options)


def signed_contracts(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish last month's signed employment contracts, one row per contract and requirement."""
    return _run_endpoint(spark, data_dir, "contrato", options)


def folder_settlements(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish final settlements added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "finiquito", options)


def folder_ppe_deliveries(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish personal protective equipment (PPE) receipts added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "epp", options)


def folder_course_certificates(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish security guard course certificates added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "os10", options)


def folder_background_checks(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish background check certificates added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "antecedentes", options)


def folder_identity_cards(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish identity card copies added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "cedula", options)


def folder_exit_letters(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish dismissal and resignation letters added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "cdrv", options)


def folder_ppe_trainings(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish PPE training records added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "cuepp", options)


def folder_relocation_annexes(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish site relocation annexes added to worker folders last month."""
    return _run_endpoint(spark, data_dir, "anexotraslado", options)


def attendance_books(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish the workers whose attendance book for last month is due, with portal site names."""
    return _run_endpoint(spark, data_dir, "asistencia", options)


def payslip_sites(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish the sites and cost centres whose payslips for last month are due."""
    return _run_endpoint(spark, data_dir, "liquidaciones", options)


def bank_transfer_proofs(
    spark: SparkSession, data_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Publish wage transfer proofs regardless of date, with portal site names."""
    return _run_endpoint(spark, data_dir, "transferencias", options)
