"""Settings that differ between deployments and runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Jobs never read the system clock, so reruns are deterministic. This is the fallback when no
# run date is passed; the CLI defaults to today's date instead.
DEFAULT_RUN_DATE = date(2025, 10, 15)

# Start date for the time series reports (backlog, turnover, missing transfers).
HISTORY_START = date(2024, 1, 1)

# A contact shared by more workers than this is treated as a placeholder, not an identifier.
MAX_WORKERS_PER_CONTACT = 10


@dataclass(frozen=True)
class Employer:
    """The company submitting the filings and its legal representative."""

    name: str
    rut: str
    representative_rut: str
    representative_email: str
    representative_phone: str
    representative_address: str


# A fictional company for trying out the jobs. Pass your own for real filings.
EXAMPLE_EMPLOYER = Employer(
    name="SERVICIOS DE EJEMPLO S.A.",
    rut="990000001-1",
    representative_rut="990000002-K",
    representative_email="representante@empresa.example",
    representative_phone="+999000000001",
    representative_address="Calle Inventada 100 - VILLA EJEMPLO",
)
