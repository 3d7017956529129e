"""Readers for the lake and for the external systems the ingest lands."""
