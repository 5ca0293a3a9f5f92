"""Readers: input tables, raw CSV logs, posted requests, stored stages."""
