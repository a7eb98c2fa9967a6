"""Default job parameters.

Jobs never read the system clock, so results are reproducible. A scheduled run passes its scheduled
time as ``as_of``; the CLI passes the current time.
"""

from datetime import date, datetime

from martlet.operators.alerts.routing import Routing
from martlet.operators.catalog.search import SearchQuery

AS_OF = datetime(2025, 7, 1)

ORDER_TESTS_AS_OF = datetime(2001, 6, 30)
ORDER_GATE_AS_OF = datetime(2001, 8, 2, 1, 30)
LATE_LINES_FROM = datetime(2001, 6, 1)

FETCH_CUTOFFS = (datetime(2025, 6, 1), datetime(2025, 6, 24))
SNAPSHOT_RUNS = (datetime(2025, 5, 1), datetime(2025, 6, 1), datetime(2025, 7, 1))
ARCHIVE_AS_OF = datetime(2025, 7, 1, 9)

ANALYSIS_REQUESTS = (("5d", "15m"), ("6mo", "1d"), ("2y", "1wk"), ("max", "1mo"))

# One (run time, batch start, batch end) tuple per error ingestion run.
ERROR_DELIVERIES = (
    (datetime(2025, 6, 24), datetime(2025, 5, 21), datetime(2025, 6, 24)),
    (AS_OF, datetime(2025, 6, 20), None),
    (AS_OF, None, datetime(2025, 6, 5)),
)

FORECAST_FROM = date(2025, 5, 1)
CLASSIFY_FROM = datetime(2025, 6, 21)

ROUTING = Routing(
    default_addresses={
        "medium": ["desk@ops.example"],
        "high": ["lead@ops.example"],
        "critical": ["lead@ops.example", "oncall@ops.example"],
    }
)

SAVED_SEARCHES = {
    1: SearchQuery("ledger"),
    2: SearchQuery("STG_%ent"),
    3: SearchQuery("pii", classification="confidential"),
    4: SearchQuery(owner="team_billing", quality_level="good"),
    5: SearchQuery("café"),
    6: SearchQuery(),
}
QUALITY_SEARCHES = {
    "search_poor": SearchQuery(quality_level="poor"),
    "search_ledger_excellent": SearchQuery("ledger", quality_level="excellent"),
}
