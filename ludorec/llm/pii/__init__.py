"""Weakly supervised PII detection in Spark SQL expressions, with no labelled data required."""

from ludorec.llm.pii.detection import (
    find_personal_data,
    fit_detector,
    redact_personal_data,
)

__all__ = ["find_personal_data", "fit_detector", "redact_personal_data"]
