"""Detect and mask personally identifiable information (PII)."""

from rackrank.llm.pii.crf import SemiMarkovCRF
from rackrank.llm.pii.detection import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)

__all__ = ["SemiMarkovCRF", "find_personal_data", "fit_tagger", "mask_personal_data"]
