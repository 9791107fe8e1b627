"""Completion audits of assembly-line production records on Spark.

The package selects the units that left the line on a report day (or every
day of a range), voids station sign-offs made after the unit passed the
roll-off gate, and builds station, component and checklist matrices with
completion rates, exception lists, written report tables and a mail outbox.
"""

from eolaudit.config import AuditConfig, DEFAULT

__all__ = ["AuditConfig", "DEFAULT"]
