"""Models trained on student records."""

from rollbook.models.forecast import program_headcount_forecast
from rollbook.models.matching import duplicate_match_model
from rollbook.models.persistence import drop_risk, return_next_term
from rollbook.models.segments import attendance_segments

__all__ = [
    "attendance_segments",
    "drop_risk",
    "duplicate_match_model",
    "program_headcount_forecast",
    "return_next_term",
]
