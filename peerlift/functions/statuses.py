"""Predicates on series status. Statuses are matched exactly, so a misspelt one is neither buying nor lost."""

from __future__ import annotations

from peerlift.columns import BUYING_STATUSES, LOST_STATUSES, NEVER_BOUGHT, STATUS
from peerlift.functions.literals import is_in


def is_buying(status: str = STATUS) -> str:
    return is_in(status, BUYING_STATUSES)


def is_lost(status: str = STATUS) -> str:
    return is_in(status, LOST_STATUSES)


def status_group(status: str = STATUS) -> str:
    """Classify a status as ``buying``, ``lost``, ``never`` or ``unknown``."""
    return f"""CASE WHEN {is_buying(status)} THEN 'buying'
                    WHEN {is_lost(status)} THEN 'lost'
                    WHEN {status} = '{NEVER_BOUGHT}' THEN 'never'
                    ELSE 'unknown' END"""
