"""Structured Streaming jobs: keep the daily results current as rows arrive.

Rows may arrive in any order and for any day, including long-closed days.
Every day's results depend only on the rows whose end-of-line day is that
day, so each micro-batch lands its rows, finds the days they touch and
recomputes exactly those days from everything landed so far; the other days
are left as they are. Writes are keyed by the micro-batch id, so a batch
that is replayed after a stop overwrites its own output and every row
counts exactly once.
"""
