"""Find, check, repair and monitor dependencies between the columns of tables, on Spark."""

from depmine.checking.measures import measure, measure_ranges
from depmine.checking.violations import check, violating_groups
from depmine.criteria import Delta, Exact, Soft
from depmine.discovery.custom import discover_where, discover_with
from depmine.discovery.scoped import discover_by
from depmine.discovery.search import discover, discover_keys
from depmine.plans.candidates import Dependency, candidates
from depmine.session import start_session

__all__ = [
    "Delta",
    "Dependency",
    "Exact",
    "Soft",
    "candidates",
    "check",
    "discover",
    "discover_by",
    "discover_keys",
    "discover_where",
    "discover_with",
    "measure",
    "measure_ranges",
    "start_session",
    "violating_groups",
]
