"""Readers and writers: feed tables, raw export lines, contact lists and report tables."""
