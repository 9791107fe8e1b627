"""Learned scores over audit results."""
