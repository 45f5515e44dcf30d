"""Job registry. Each job takes a SparkSession and the data directory, and returns a DataFrame."""

from tramita.models import (
    base_pay,
    document_types,
    early_exits,
    error_causes,
    rejections,
)
from tramita.plans.authority import checks, filing_run, progress
from tramita.plans.compliance import (
    arrivals,
    dossiers,
    paperwork,
    registration,
    requirements,
    sites,
)
from tramita.plans.landing import pulls, roster
from tramita.plans.portal import backfill, endpoints, monthly_run, pending, uploads
from tramita.plans.quality import codes, dates, identities, names, ruts
from tramita.plans.results import audits, ledger, recording, status
from tramita.plans.workforce import spells, terms
from tramita.streaming import documents as document_streams
from tramita.streaming import results as result_streams

_JOBS = (
    endpoints.signed_safety_kits,
    endpoints.signed_contracts,
    endpoints.folder_settlements,
    endpoints.folder_ppe_deliveries,
    endpoints.folder_course_certificates,
    endpoints.folder_background_checks,
    endpoints.folder_identity_cards,
    endpoints.folder_exit_letters,
    endpoints.folder_ppe_trainings,
    endpoints.folder_relocation_annexes,
    endpoints.attendance_books,
    endpoints.payslip_sites,
    endpoints.bank_transfer_proofs,
    monthly_run.monthly_portal_run,
    monthly_run.portal_run_with_pulls,
    backfill.backfill_portal_months,
    pending.portal_uploads_pending,
    pending.site_uploads_pending,
    pending.unexpected_portal_successes,
    uploads.portal_status_upsert,
    uploads.portal_outcome_rollup,
    filing_run.hires_to_file,
    filing_run.annexes_to_file,
    filing_run.terminations_to_file,
    filing_run.authority_filing_run,
    filing_run.refile_after_results,
    checks.pending_form_defects,
    checks.conflicting_contracts,
    progress.filings_awaiting_hire,
    progress.refiling_risks,
    progress.ledger_reconciliation,
    progress.filing_delay_by_month,
    progress.daily_filing_backlog,
    recording.record_hire_results,
    recording.record_annex_results,
    recording.record_termination_results,
    recording.record_portal_results,
    recording.result_post_verdicts,
    status.filing_status_upsert,
    ledger.compact_filing_ledger,
    ledger.successful_filing_ids,
    audits.double_filings,
    audits.filing_error_patterns,
    pulls.land_report_pulls,
    pulls.report_header_drift,
    roster.roster_upsert,
    codes.lookup_rule_chain,
    codes.unmapped_codes,
    dates.report_stamp_gate,
    dates.date_parse_profile,
    dates.filing_id_samples,
    ruts.employee_match_audit,
    ruts.rut_validity_audit,
    ruts.frequent_folder_ruts,
    names.uncatalogued_document_types,
    names.site_alias_suggestions,
    identities.worker_identity_clusters,
    identities.near_duplicate_employees,
    arrivals.late_documents,
    arrivals.approx_workers_documented,
    arrivals.approx_landing_lag_quantiles,
    requirements.worker_requirement_gaps,
    requirements.site_compliance_scorecard,
    paperwork.latest_worker_documents,
    paperwork.unsigned_documents,
    paperwork.hire_signature_lag,
    paperwork.exit_paperwork_check,
    sites.sites_without_transfer,
    sites.shared_staff_site_groups,
    registration.unregistered_rostered_workers,
    dossiers.worker_dossiers,
    spells.terminated_still_on_roster,
    spells.employment_spells,
    spells.monthly_turnover,
    spells.continuous_service,
    terms.contract_terms_history,
    terms.expiring_contracts,
    terms.declared_pay_summary,
    result_streams.stream_results_to_ledger,
    result_streams.stream_stuck_filings,
    result_streams.stream_portal_error_rates,
    result_streams.stream_upload_sessions,
    document_streams.stream_report_landing,
    document_streams.stream_documents_to_file,
    document_streams.stream_document_confirmations,
    rejections.filing_rejection_model,
    document_types.document_type_model,
    early_exits.early_exit_model,
    base_pay.base_pay_model,
    error_causes.error_cause_clusters,
)
JOBS = {job.__name__: job for job in _JOBS}
