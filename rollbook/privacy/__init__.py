"""Release audits, opt-out tracking and disclosure control."""

from rollbook.privacy.audit import (
    coming_of_age,
    disclosure_log,
    release_audit_sample,
    suppression_funnel,
    withheld_log,
)
from rollbook.privacy.deidentified import deidentified_release
from rollbook.privacy.leaks import duplicate_opt_out_leaks, shared_contact_leaks
from rollbook.privacy.opt_outs import missed_opt_outs, opt_out_periods, release_recall
from rollbook.privacy.policy_impact import directory_policy_impact
from rollbook.privacy.screen import approx_suppression_screen
from rollbook.privacy.statistics import (
    complementary_cell_suppression,
    program_counts_masked,
    reidentification_risk,
)

__all__ = [
    "approx_suppression_screen",
    "coming_of_age",
    "complementary_cell_suppression",
    "deidentified_release",
    "directory_policy_impact",
    "disclosure_log",
    "duplicate_opt_out_leaks",
    "missed_opt_outs",
    "opt_out_periods",
    "program_counts_masked",
    "reidentification_risk",
    "release_audit_sample",
    "release_recall",
    "shared_contact_leaks",
    "suppression_funnel",
    "withheld_log",
]
