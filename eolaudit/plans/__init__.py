"""Report plans composed from the operators: the daily sheets, the all-days
report, exceptions, summaries and the outbox."""
